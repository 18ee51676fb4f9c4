SELECT object_name, layer, if(object_name = 'gym_summary', 'view', 'table') AS kind, row_count, tagged_columns
FROM (
    SELECT 'registered_users_bz', 'bronze', count(*), 1 FROM registered_users
    UNION ALL SELECT 'gym_logins_bz', 'bronze', count(*), 1 FROM gym_logins
    UNION ALL SELECT 'kafka_multiplex_bz', 'bronze', count(*), 0 FROM multiplex_messages
    UNION ALL SELECT unnest(['users', 'gym_logs']), 'silver', 0, 1
    UNION ALL SELECT 'user_profile', 'silver', 0, 9
    UNION ALL SELECT unnest(['heart_rate', 'user_bins', 'workouts', 'completed_workouts']), 'silver', 0, 0
    UNION ALL SELECT unnest(['workout_bpm', 'date_lookup']), 'silver', 0, 0
    UNION ALL SELECT unnest(['workout_bpm_summary', 'gym_summary']), 'gold', 0, 0
) AS objects (object_name, layer, row_count, tagged_columns)
