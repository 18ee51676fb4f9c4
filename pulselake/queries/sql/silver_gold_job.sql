-- uses: gold_workout_bpm_summary, gold_gym_summary, silver_date_lookup
SELECT 'users' AS table_name, 'silver' AS layer, count(*) AS row_count FROM silver_users
UNION ALL SELECT 'gym_logs', 'silver', count(*) FROM silver_gym_logs
UNION ALL SELECT 'user_bins', 'silver', count(*) FROM silver_user_bins
UNION ALL SELECT 'completed_workouts', 'silver', count(*) FROM silver_completed_workouts
UNION ALL SELECT 'workout_bpm', 'silver', count(*) FROM silver_workout_bpm
UNION ALL SELECT 'date_lookup', 'silver', count(*) FROM silver_date_lookup
UNION ALL SELECT 'workout_bpm_summary', 'gold', count(*) FROM gold_workout_bpm_summary
UNION ALL SELECT 'gym_summary', 'gold', count(*) FROM gold_gym_summary
