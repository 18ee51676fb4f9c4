-- uses: typed_registrations
SELECT user_id, device_id, mac_address, registration_timestamp,
    load_time >= TIMESTAMPTZ '2023-01-04 00:00:00+00' AS inserted
FROM typed_registrations
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY inserted, registration_timestamp DESC NULLS LAST, device_id DESC NULLS LAST, mac_address DESC NULLS LAST
) = 1
