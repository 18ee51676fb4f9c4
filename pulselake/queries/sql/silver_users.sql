-- uses: typed_registrations
SELECT user_id, device_id, mac_address, registration_timestamp
FROM typed_registrations
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY registration_timestamp DESC NULLS LAST, device_id DESC NULLS LAST, mac_address DESC NULLS LAST
) = 1
