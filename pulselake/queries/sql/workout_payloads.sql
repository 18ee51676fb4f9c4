-- uses: message_documents
SELECT * EXCLUDE (seconds),
    CASE WHEN seconds >= 0 AND seconds < 253402300800 THEN make_timestamp(round(seconds * 1e6)::BIGINT) END AS time,
    coalesce(user_id, workout_id, session_id, seconds) IS NOT NULL OR action IS NOT NULL AS readable
FROM (
    SELECT *,
        if(json_type(doc, '$.user_id') LIKE '%BIGINT', try_cast(doc ->> 'user_id' AS BIGINT), NULL) AS user_id,
        if(json_type(doc, '$.workout_id') LIKE '%BIGINT', try_cast(doc ->> 'workout_id' AS INT), NULL) AS workout_id,
        if(json_type(doc, '$.session_id') LIKE '%BIGINT', try_cast(doc ->> 'session_id' AS INT), NULL) AS session_id,
        try_cast((doc -> 'timestamp')::VARCHAR AS DOUBLE) AS seconds,
        doc ->> 'action' AS action
    FROM message_documents
    WHERE topic = 'workout'
)
