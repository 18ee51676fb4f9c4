-- uses: silver_completed_workouts
SELECT user_id, workout_id, session_id, start_time, min(end_time) AS end_time
FROM silver_completed_workouts
WHERE end_time >= start_time
GROUP BY ALL
