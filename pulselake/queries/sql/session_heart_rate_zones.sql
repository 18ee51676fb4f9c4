-- uses: paired_session_readings, profile_ages
SELECT user_id, workout_id, session_id, start_time, zone, count(*) AS readings, sum(micros) / 1e6 AS seconds
FROM (
    SELECT *,
        len([share FOR share IN [50, 60, 70, 80, 90] IF floor(highest) * 100 >= share * (220 - age)])::INT AS zone,
        least(300000000, epoch_us(coalesce(
            lead(time) OVER (PARTITION BY user_id, workout_id, session_id, start_time ORDER BY time), end_time
        )) - epoch_us(time)) AS micros
    FROM (SELECT * EXCLUDE (heartrate), max(heartrate) AS highest FROM paired_session_readings GROUP BY ALL)
    JOIN profile_ages USING (user_id)
    WHERE age IS NOT NULL
)
GROUP BY ALL
