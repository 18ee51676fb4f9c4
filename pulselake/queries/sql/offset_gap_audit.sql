SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
    count(*) - count(DISTINCT "offset") AS redelivered,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap
FROM (
    SELECT *, greatest("offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1, 0) AS gap
    FROM multiplex_messages
    WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
)
GROUP BY topic, "partition"
