-- uses: silver_workouts
SELECT * FROM silver_workouts QUALIFY time IS NOT DISTINCT FROM max(time) OVER (PARTITION BY user_id, workout_id)
