SELECT check_name, expected::BIGINT AS expected, actual, actual - expected AS difference, actual = expected AS passed
FROM (
    SELECT 'registered_users', 5, count(*) FROM registered_users
    UNION ALL SELECT 'gym_logins', 8, count(*) FROM gym_logins
    UNION ALL SELECT 'user_info', 7, count(*) FROM multiplex_messages WHERE topic = 'user_info'
    UNION ALL SELECT 'workout', 16, count(*) FROM multiplex_messages WHERE topic = 'workout'
    UNION ALL SELECT 'bpm', 253801, count(*) FROM multiplex_messages WHERE topic = 'bpm'
) AS checks (check_name, expected, actual)
