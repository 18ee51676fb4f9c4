-- uses: stored_mac_addresses, gold_gym_summary
WITH seen AS (
    SELECT reader, table_name AS object_name,
        if(reader IN ('data_engineers', 'admins'), mac_address, mac_address[:8] || ':XX:XX:XX') AS mac
    FROM (
        SELECT *, unnest(['data_engineers', 'admins', 'analysts', 'anonymous']) AS reader
        FROM (FROM stored_mac_addresses UNION ALL SELECT 'gym_summary', mac_address FROM gold_gym_summary)
    )
)
SELECT reader, object_name, count(seen.reader) AS row_count, count(DISTINCT mac) AS addresses,
    count(*) FILTER (mac LIKE '%0') AS probe_rows, count(registered) AS matched_rows
FROM (SELECT unnest(['data_engineers', 'admins', 'analysts', 'anonymous']) AS reader)
CROSS JOIN (SELECT unnest(['registered_users_bz', 'gym_logins_bz', 'users', 'gym_logs', 'gym_summary']) AS object_name)
LEFT JOIN seen USING (reader, object_name)
LEFT JOIN (SELECT DISTINCT reader, mac, true AS registered FROM seen WHERE object_name = 'users') USING (reader, mac)
GROUP BY reader, object_name
