-- uses: typed_registrations, profile_payloads, workout_payloads, bpm_payloads
WITH pause AS (SELECT TIMESTAMPTZ '2023-01-04 00:00:00+00'),
holders AS (
    SELECT user_id, device_id
    FROM typed_registrations
    WHERE load_time < (FROM pause)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY registration_timestamp DESC NULLS LAST, device_id DESC NULLS LAST
    ) = 1
),
live AS (
    SELECT user_id
    FROM profile_payloads
    WHERE load_time < (FROM pause)
    QUALIFY update_type <> 'delete' AND row_number() OVER (
        PARTITION BY user_id ORDER BY updated DESC NULLS LAST, "offset" DESC NULLS LAST, value DESC
    ) = 1
),
known_events AS (SELECT * FROM workout_payloads WHERE load_time < (FROM pause)),
pairs AS (
    SELECT user_id, workout_id, session_id, began.time AS start_time, ended.time AS end_time,
        count(*) OVER (PARTITION BY user_id, workout_id, session_id) AS pairs_of_key
    FROM known_events AS began
    JOIN known_events AS ended USING (user_id, workout_id, session_id)
    WHERE began.action = 'start' AND ended.action = 'stop'
)
SELECT user_id, workout_id, session_id, sum(pairs_of_key)::BIGINT AS previous_recordings
FROM pairs
JOIN live USING (user_id)
JOIN holders USING (user_id)
JOIN bpm_payloads USING (device_id)
WHERE load_time < (FROM pause) AND heartrate > 0 AND time BETWEEN start_time AND end_time
GROUP BY ALL
