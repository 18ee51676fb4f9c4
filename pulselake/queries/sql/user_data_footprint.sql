-- uses: multiplex_messages=held_messages, typed_registrations, user_info_changes, latest_profile_changes
-- uses: silver_workouts, bpm_payloads, silver_gym_logs
WITH traces (user_id, kind) AS (
    SELECT user_id, 'registration' FROM typed_registrations
    UNION ALL SELECT user_id, 'change' FROM user_info_changes
    UNION ALL SELECT user_id, 'event' FROM silver_workouts
    UNION ALL
    SELECT user_id, 'reading'
    FROM bpm_payloads JOIN (SELECT DISTINCT user_id, device_id FROM typed_registrations) USING (device_id)
    UNION ALL
    SELECT user_id, 'visit'
    FROM silver_gym_logs JOIN (SELECT DISTINCT user_id, mac_address FROM typed_registrations) USING (mac_address)
)
SELECT user_id,
    count(*) FILTER (kind = 'registration') AS registrations,
    count(*) FILTER (kind = 'change') AS profile_changes,
    count(*) FILTER (kind = 'event') AS workout_events,
    count(*) FILTER (kind = 'reading') AS readings,
    count(*) FILTER (kind = 'visit') AS gym_visits,
    user_id IN (SELECT user_id FROM latest_profile_changes WHERE update_type = 'delete') AS deleted
FROM traces
WHERE user_id IS NOT NULL
GROUP BY user_id
