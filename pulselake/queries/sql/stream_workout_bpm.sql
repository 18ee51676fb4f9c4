-- uses: stream_completed_workouts, silver_users, silver_heart_rate
SELECT sessions.*,
    min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm, max(heartrate) AS max_bpm, count(*) AS num_recordings
FROM stream_completed_workouts AS sessions
JOIN silver_users USING (user_id)
JOIN (SELECT DISTINCT * FROM silver_heart_rate) USING (device_id)
WHERE time BETWEEN start_time AND end_time
GROUP BY ALL
