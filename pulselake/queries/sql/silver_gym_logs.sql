SELECT *, date_diff('second', login, logout) / 60 AS duration_minutes
FROM (
    SELECT lower(mac_address) AS mac_address,
        gym,
        CASE WHEN came >= 0 AND came < 253402300800 THEN make_timestamp(floor(came)::BIGINT * 1000000) END AS login,
        CASE WHEN went >= 0 AND went < 253402300800 THEN make_timestamp(floor(went)::BIGINT * 1000000) END AS logout
    FROM (
        SELECT mac_address, gym,
            try_cast(regexp_extract(login, '^\s*([-+.eE\d]+)\s*$', 1) AS DOUBLE) AS came,
            try_cast(regexp_extract(logout, '^\s*([-+.eE\d]+)\s*$', 1) AS DOUBLE) AS went
        FROM gym_logins
    )
)
