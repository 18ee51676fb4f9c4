-- uses: completed_workouts_paired
WITH days AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM completed_workouts_paired),
runs AS (
    SELECT user_id, opening.day AS first_day, min(closing.day) AS last_day, last_day - first_day + 1 AS span
    FROM days AS opening
    JOIN days AS closing USING (user_id)
    WHERE closing.day >= opening.day
        AND NOT EXISTS (FROM days WHERE days.user_id = opening.user_id AND days.day = opening.day - 1)
        AND NOT EXISTS (FROM days WHERE days.user_id = closing.user_id AND days.day = closing.day + 1)
    GROUP BY user_id, opening.day
)
SELECT user_id, sum(span)::BIGINT AS active_days, count(*) AS streaks, max(span) AS longest_days,
    first(first_day ORDER BY span DESC, first_day) AS longest_start, max(last_day) AS last_active
FROM runs
GROUP BY user_id
