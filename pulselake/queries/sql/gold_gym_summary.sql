-- uses: silver_gym_logs, silver_users, silver_completed_workouts
SELECT login::DATE AS date, gym, mac_address, workout_id, session_id,
    round(duration_minutes) AS minutes_in_gym,
    round((floor(epoch(end_time)) - floor(epoch(start_time))) / 60) + 0.0 AS minutes_exercising
FROM silver_gym_logs
JOIN silver_users USING (mac_address)
JOIN silver_completed_workouts USING (user_id)
WHERE start_time BETWEEN login AND logout
