-- uses: silver_workout_bpm, silver_user_bins
SELECT user_id, workout_id, session_id, age_group, gender, city, state,
    min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm, max(heartrate) AS max_bpm, count(*) AS num_recordings
FROM (SELECT DISTINCT * EXCLUDE (start_time, end_time) FROM silver_workout_bpm)
JOIN silver_user_bins USING (user_id)
GROUP BY ALL
