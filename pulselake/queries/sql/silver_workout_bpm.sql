-- uses: silver_heart_rate, silver_users, silver_completed_workouts
SELECT sessions.*, time, heartrate
FROM silver_heart_rate
JOIN silver_users USING (device_id)
JOIN silver_completed_workouts AS sessions USING (user_id)
WHERE time BETWEEN start_time AND end_time
