-- uses: paired_session_readings
WITH at_end AS (
    SELECT *
    FROM paired_session_readings
    WHERE time >= end_time - INTERVAL 300 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY user_id, workout_id, session_id, start_time ORDER BY time DESC, heartrate DESC
    ) = 1
)
SELECT user_id, workout_id, session_id, start_time, at_end.heartrate AS end_bpm, later.heartrate AS later_bpm,
    end_bpm - later_bpm AS drop_bpm, date_diff('second', at_end.time, later.time) AS gap_seconds
FROM at_end
JOIN user_bpm_readings AS later USING (user_id)
WHERE later.time BETWEEN end_time + INTERVAL 60 SECOND AND end_time + INTERVAL 300 SECOND
QUALIFY row_number() OVER (
    PARTITION BY user_id, workout_id, session_id, start_time ORDER BY later.time, later.heartrate DESC
) = 1
