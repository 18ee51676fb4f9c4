-- uses: bpm_payloads, workout_payloads, profile_payloads
SELECT topic, "partition", "offset", value, source_file,
    CASE
        WHEN readable IS NULL THEN 'unknown_topic'
        WHEN NOT readable THEN 'unreadable'
        WHEN lacks_id THEN 'missing_id'
        WHEN time IS NULL THEN 'missing_time'
        WHEN good IS NOT TRUE THEN 'bad_value'
    END AS reason
FROM (
    SELECT *, device_id IS NULL AS lacks_id, heartrate > 0 AS good FROM bpm_payloads
    UNION ALL BY NAME
    SELECT *, user_id IS NULL OR workout_id IS NULL OR session_id IS NULL AS lacks_id,
        action IN ('start', 'stop') AS good
    FROM workout_payloads
    UNION ALL BY NAME
    SELECT *, user_id IS NULL AS lacks_id, update_type IN ('new', 'update', 'delete') AS good, updated AS time
    FROM profile_payloads
    UNION ALL BY NAME
    SELECT * FROM multiplex_messages WHERE topic IS NULL OR topic NOT IN ('bpm', 'workout', 'user_info')
)
WHERE reason IS NOT NULL
