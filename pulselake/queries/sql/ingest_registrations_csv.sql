-- uses: landed_csv_rows
SELECT fields[1] AS user_id,
    try_cast(regexp_extract(fields[2], '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS device_id,
    fields[3] AS mac_address,
    fields[4] AS registration_timestamp,
    file_name
FROM landed_csv_rows
WHERE file_name GLOB '*registered_users*.csv'
