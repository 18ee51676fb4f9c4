-- uses: typed_registrations
SELECT user_id, device_id, mac_address, registration_timestamp
FROM typed_registrations
JOIN (SELECT DISTINCT file_name, landed_at FROM landing_lines) USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY landed_at >= TIMESTAMPTZ '2023-01-04 00:00:00+00',
        registration_timestamp DESC NULLS LAST, device_id DESC NULLS LAST, mac_address DESC NULLS LAST
) = 1
