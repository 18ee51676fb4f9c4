-- uses: registered_users=ingest_registrations_csv, gym_logins=ingest_gym_logins_csv
-- uses: multiplex_messages=ingest_multiplex_json, gold_workout_bpm_summary, gold_gym_summary
SELECT 'gym_login_files' AS metric, 'raw' AS tier, count(DISTINCT file_name) AS total
FROM landing_lines
WHERE file_name GLOB '*gym_logins*.csv'
UNION ALL SELECT 'bpm_files', 'raw', count(DISTINCT file_name) FROM landing_lines WHERE file_name GLOB '*bpm_*.json'
UNION ALL SELECT 'gym_logins_bz', 'bronze', count(*) FROM gym_logins
UNION ALL SELECT 'registered_users_bz', 'bronze', count(*) FROM registered_users
UNION ALL SELECT 'users', 'silver', count(*) FROM silver_users
UNION ALL SELECT 'gym_logs', 'silver', count(*) FROM silver_gym_logs
UNION ALL SELECT 'workout_bpm', 'silver', count(*) FROM silver_workout_bpm
UNION ALL SELECT 'workout_bpm_summary', 'gold', count(*) FROM gold_workout_bpm_summary
UNION ALL SELECT 'gym_summary', 'gold', count(*) FROM gold_gym_summary
