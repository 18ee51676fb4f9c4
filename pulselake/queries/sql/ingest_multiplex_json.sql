SELECT doc ->> 'key' AS key,
    doc ->> 'value' AS value,
    nullif(doc ->> 'topic', '') AS topic,
    if(json_type(doc, '$.partition') LIKE '%BIGINT', try_cast(doc ->> 'partition' AS BIGINT), NULL) AS "partition",
    if(json_type(doc, '$.offset') LIKE '%BIGINT', try_cast(doc ->> 'offset' AS BIGINT), NULL) AS "offset",
    if(json_type(doc, '$.timestamp') LIKE '%BIGINT', try_cast(doc ->> 'timestamp' AS BIGINT), NULL) AS "timestamp",
    CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN make_timestamp("timestamp" * 1000000)::DATE END AS date,
    year(date) || '-' || week(date) AS week_part,
    file_name
FROM (
    SELECT file_name, CASE WHEN json_valid(line) THEN line::JSON END AS doc
    FROM landing_lines
    WHERE file_name GLOB '*_*.json' AND trim(line) <> ''
)
