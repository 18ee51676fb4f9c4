-- uses: relayed_or_buffered
WITH unwrapped AS (
    SELECT key, doc ->> 'value' AS payload, doc ->> 'topic' AS inner_topic, "partition", "offset", load_time, source_file,
        if(json_type(doc, '$.timestamp') LIKE '%BIGINT', try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS sent,
        if(sent BETWEEN 0 AND 253402300799999, sent, NULL) AS millis
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM relayed_or_buffered)
),
merged AS (
    SELECT key, value, nullif(topic, '') AS topic, "partition", "offset", "timestamp", load_time, source_file,
        false AS relayed
    FROM multiplex_messages
    UNION ALL
    SELECT key, payload, inner_topic, "partition", "offset", millis // 1000, load_time, source_file, true
    FROM unwrapped ANTI JOIN multiplex_messages ON topic = inner_topic AND value = payload
    WHERE inner_topic <> '' AND payload IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inner_topic, payload ORDER BY load_time, millis, "partition", "offset", key, source_file
    ) = 1
)
SELECT key, value, topic, "partition", "offset", "timestamp", year(date) || '-' || week(date) AS week_part,
    make_timestamp(epoch_us(load_time)) AS load_time, source_file, relayed
FROM (
    SELECT *,
        CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN make_timestamp("timestamp" * 1000000)::DATE END AS date
    FROM merged
)
