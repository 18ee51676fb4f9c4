-- uses: stored_mac_addresses
SELECT table_name, reader_group,
    if(reader_group = 'analysts', mac_address[:8] || ':XX:XX:XX', mac_address) AS mac_address,
    count(*) AS row_count
FROM (SELECT *, unnest(['data_engineers', 'admins', 'analysts']) AS reader_group FROM stored_mac_addresses)
GROUP BY ALL
