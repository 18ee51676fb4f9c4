-- uses: typed_registrations
WITH RECURSIVE links AS (
    SELECT a.user_id, b.user_id AS linked FROM typed_registrations AS a JOIN typed_registrations AS b USING (device_id)
    UNION
    SELECT a.user_id, b.user_id FROM typed_registrations AS a JOIN typed_registrations AS b USING (mac_address)
    WHERE regexp_full_match(mac_address, '[0-9a-f]{2}(:[0-9a-f]{2}){5}')
),
reach (member, user_id) AS (
    SELECT user_id, user_id FROM typed_registrations WHERE user_id IS NOT NULL
    UNION
    SELECT member, linked FROM reach JOIN links USING (user_id) WHERE linked IS NOT NULL
)
SELECT member AS user_id, min(user_id) AS group_id, count(*) AS group_size FROM reach GROUP BY member
