-- uses: bpm_payloads, silver_users, silver_workout_bpm, silver_user_profile
WITH matched AS (
    SELECT device_id, time, bool_or(user_id IN (SELECT user_id FROM silver_user_profile)) AS has_profile
    FROM silver_workout_bpm
    JOIN silver_users USING (user_id)
    GROUP BY device_id, time
)
SELECT make_timestamp(epoch_us(load_time))::DATE AS load_date,
    CASE
        WHEN heartrate IS NULL OR heartrate <= 0 THEN 'no_rate'
        WHEN device_id IS NULL OR time IS NULL THEN 'incomplete'
        WHEN known IS NULL THEN 'unknown_device'
        WHEN has_profile IS NULL THEN 'outside_session'
        WHEN NOT has_profile THEN 'no_profile'
        ELSE 'in_gold'
    END AS fate,
    count(*) AS messages
FROM bpm_payloads
LEFT JOIN (SELECT DISTINCT device_id, true AS known FROM silver_users) USING (device_id)
LEFT JOIN matched USING (device_id, time)
GROUP BY ALL
