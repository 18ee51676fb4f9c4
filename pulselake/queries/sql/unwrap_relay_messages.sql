SELECT * EXCLUDE (millis),
    CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN make_timestamp(millis * 1000) END AS event_time
FROM (
    SELECT key, "partition", "offset", doc ->> 'topic' AS topic, doc ->> 'value' AS value,
        if(json_type(doc, '$.timestamp') LIKE '%BIGINT', try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS millis
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM relay_messages)
)
WHERE topic IS NOT NULL
