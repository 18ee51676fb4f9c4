-- uses: silver_workout_bpm, gold_workout_bpm_summary
SELECT 1 AS step, 'kafka_multiplex_bz' AS table_name, count(*) AS row_count, count(DISTINCT key) AS senders
FROM multiplex_messages
UNION ALL SELECT 2, 'workout_bpm', count(*), count(DISTINCT user_id) FROM silver_workout_bpm
UNION ALL SELECT 3, 'workout_bpm_summary', count(*), count(DISTINCT user_id) FROM gold_workout_bpm_summary
