SELECT
    try_cast(regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS user_id,
    device_id,
    lower(mac_address) AS mac_address,
    CASE WHEN seconds >= 0 AND seconds < 253402300800 THEN make_timestamp(floor(seconds)::BIGINT * 1000000) END
        AS registration_timestamp,
    * EXCLUDE (user_id, device_id, mac_address, registration_timestamp, seconds)
FROM (
    SELECT *, try_cast(regexp_extract(registration_timestamp, '^\s*([-+.eE\d]+)\s*$', 1) AS DOUBLE) AS seconds
    FROM registered_users
)
