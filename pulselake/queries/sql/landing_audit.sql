SELECT dataset, count(bytes) AS files, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    coalesce(max(bytes), 0)::BIGINT AS largest_bytes
FROM unnest(['registered_users', 'gym_logins', 'date_lookup', 'multiplex', 'ignored']) AS datasets (dataset)
LEFT JOIN (
    SELECT sum(strlen(line) + 1) AS bytes,
        CASE
            WHEN file_name GLOB '*registered_users*.csv' THEN 'registered_users'
            WHEN file_name GLOB '*gym_logins*.csv' THEN 'gym_logins'
            WHEN file_name GLOB '*date-lookup*.json' THEN 'date_lookup'
            WHEN file_name GLOB '*_*.json' THEN 'multiplex'
            ELSE 'ignored'
        END AS dataset
    FROM landing_lines
    GROUP BY file_name
) USING (dataset)
GROUP BY dataset
