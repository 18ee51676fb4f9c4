-- uses: completed_workouts_paired, user_bpm_readings
SELECT sessions.*, time, heartrate
FROM completed_workouts_paired AS sessions
JOIN user_bpm_readings USING (user_id)
WHERE time BETWEEN start_time AND end_time
