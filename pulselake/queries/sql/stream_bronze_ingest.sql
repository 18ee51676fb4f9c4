-- uses: ingest_registrations_csv, ingest_gym_logins_csv, ingest_multiplex_json
SELECT table_name, file_name, count(*) AS row_count, count(all_fields) AS complete_rows
FROM (
    SELECT 'registered_users_bz', file_name, user_id || device_id || mac_address || registration_timestamp
    FROM ingest_registrations_csv
    UNION ALL
    SELECT 'gym_logins_bz', file_name, mac_address || gym || login || logout FROM ingest_gym_logins_csv
    UNION ALL
    SELECT 'kafka_multiplex_bz', file_name, key || value || topic || "partition" || "offset" || "timestamp"
    FROM ingest_multiplex_json
) AS loaded (table_name, file_name, all_fields)
GROUP BY ALL
