-- uses: placed_readings, typed_registrations
SELECT device_id, user_id, count(*) AS readings, min(time) AS first_time, max(time) AS last_time,
    avg(heartrate) AS avg_bpm
FROM (
    SELECT *, (
        SELECT user_id
        FROM typed_registrations AS owner
        WHERE owner.device_id = reading.device_id AND registration_timestamp <= time AND user_id IS NOT NULL
        ORDER BY registration_timestamp DESC, user_id DESC
        LIMIT 1
    ) AS user_id
    FROM placed_readings AS reading
)
GROUP BY ALL
