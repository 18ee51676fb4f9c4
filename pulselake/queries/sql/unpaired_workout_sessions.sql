-- uses: silver_workouts
SELECT user_id, workout_id, session_id,
    count(*) FILTER (action = 'start') AS starts,
    count(*) FILTER (action = 'stop') AS stops,
    CASE
        WHEN starts = 0 THEN 'no_start'
        WHEN stops = 0 THEN 'no_stop'
        WHEN count(*) > 2 THEN 'repeated'
        WHEN count(time) < 2 THEN 'no_time'
        WHEN min(time) FILTER (action = 'stop') < min(time) FILTER (action = 'start') THEN 'reversed'
    END AS problem
FROM silver_workouts
WHERE user_id IS NOT NULL AND workout_id IS NOT NULL AND session_id IS NOT NULL AND action IN ('start', 'stop')
GROUP BY user_id, workout_id, session_id
HAVING problem IS NOT NULL
