-- uses: user_bpm_readings, completed_workouts_paired
SELECT *, avg(resting_bpm) OVER (
    PARTITION BY user_id ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
) AS baseline_bpm
FROM (
    SELECT user_id, time::DATE AS date, count(*) AS readings, median(heartrate) AS resting_bpm
    FROM user_bpm_readings AS reading
    WHERE NOT EXISTS (
        FROM completed_workouts_paired AS sessions
        WHERE sessions.user_id = reading.user_id AND time BETWEEN start_time AND end_time + INTERVAL 600 SECOND
    )
    GROUP BY ALL
)
