-- uses: landed_csv_rows
SELECT fields[1] AS mac_address,
    try_cast(regexp_extract(fields[2], '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS gym,
    fields[3] AS login,
    fields[4] AS logout,
    file_name
FROM landed_csv_rows
WHERE file_name GLOB '*gym_logins*.csv'
