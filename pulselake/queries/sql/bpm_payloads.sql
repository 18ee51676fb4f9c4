-- uses: message_documents
SELECT * EXCLUDE (seconds),
    CASE WHEN seconds BETWEEN 0 AND 253402300799 THEN make_timestamp(seconds * 1000000) END AS time,
    coalesce(device_id, seconds, heartrate) IS NOT NULL AS readable
FROM (
    SELECT *,
        if(json_type(doc, '$.device_id') LIKE '%BIGINT', try_cast(doc ->> 'device_id' AS BIGINT), NULL) AS device_id,
        if(json_type(doc, '$.time') LIKE '%BIGINT', try_cast(doc ->> 'time' AS BIGINT), NULL) AS seconds,
        try_cast((doc -> 'heartrate')::VARCHAR AS DOUBLE) AS heartrate
    FROM message_documents
    WHERE topic = 'bpm'
)
