-- uses: latest_profile_changes, silver_workout_bpm, silver_gym_logs
WITH gone AS (SELECT user_id FROM latest_profile_changes WHERE update_type = 'delete'),
leaving AS (SELECT * FROM silver_users SEMI JOIN gone USING (user_id)),
staying AS (SELECT * FROM silver_users ANTI JOIN gone USING (user_id)),
marked (table_name, erased) AS (
    SELECT 'users', user_id IN (FROM gone) FROM silver_users
    UNION ALL SELECT 'workouts', user_id IN (FROM gone) FROM silver_workouts
    UNION ALL SELECT 'completed_workouts', user_id IN (FROM gone) FROM silver_completed_workouts
    UNION ALL SELECT 'workout_bpm', user_id IN (FROM gone) FROM silver_workout_bpm
    UNION ALL
    SELECT 'heart_rate', device_id IN (SELECT device_id FROM leaving EXCEPT SELECT device_id FROM staying)
    FROM silver_heart_rate
    UNION ALL
    SELECT 'gym_logs', mac_address IN (SELECT mac_address FROM leaving EXCEPT SELECT mac_address FROM staying)
    FROM silver_gym_logs
)
SELECT table_name, count(marked.table_name) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM unnest(['users', 'workouts', 'completed_workouts', 'workout_bpm', 'heart_rate', 'gym_logs']) AS silver (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
