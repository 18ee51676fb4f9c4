WITH declared (table_name, column_name, declared_type) AS (
    SELECT 'registered_users', unnest(['user_id', 'registration_timestamp']), unnest(['bigint', 'double'])
    UNION ALL SELECT 'gym_logins', unnest(['login', 'logout']), 'double'
    UNION ALL SELECT 'date_lookup_raw', 'date', 'date'
    UNION ALL SELECT 'date_lookup_raw', unnest(['week', 'year', 'month', 'dayofweek', 'dayofmonth', 'dayofyear']), 'int'
),
cells AS (
    SELECT field, text
    FROM registered_users UNPIVOT INCLUDE NULLS (text FOR field IN (user_id, registration_timestamp))
    UNION ALL
    SELECT field, text FROM gym_logins UNPIVOT INCLUDE NULLS (text FOR field IN (login, logout))
    UNION ALL
    SELECT field, text
    FROM date_lookup_raw
    UNPIVOT INCLUDE NULLS (text FOR field IN ("date", "week", "year", "month", dayofweek, dayofmonth, dayofyear))
)
SELECT table_name, column_name, declared_type, count(field) AS row_count, count(field) - count(text) AS null_values,
    count(text) - count(CASE declared_type
        WHEN 'bigint' THEN try_cast(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)::VARCHAR
        WHEN 'int' THEN try_cast(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS INT)::VARCHAR
        WHEN 'double' THEN nullif(regexp_extract(text, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'), '')
        WHEN 'date' THEN try_cast(regexp_extract(text, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE)::VARCHAR
    END) AS lost_values
FROM declared
LEFT JOIN cells ON field = column_name
GROUP BY table_name, column_name, declared_type
