-- uses: silver_completed_workouts
SELECT DISTINCT * FROM silver_completed_workouts WHERE end_time BETWEEN start_time AND start_time + INTERVAL 24 HOUR
