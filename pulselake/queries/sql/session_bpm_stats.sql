-- uses: silver_workout_bpm
SELECT user_id, workout_id, session_id,
    min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm, max(heartrate) AS max_bpm, count(*) AS num_recordings
FROM silver_workout_bpm
GROUP BY ALL
