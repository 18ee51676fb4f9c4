-- uses: silver_workouts
SELECT user_id, workout_id, session_id, began.time AS start_time, ended.time AS end_time
FROM silver_workouts AS began
JOIN silver_workouts AS ended USING (user_id, workout_id, session_id)
WHERE began.action = 'start' AND ended.action = 'stop'
