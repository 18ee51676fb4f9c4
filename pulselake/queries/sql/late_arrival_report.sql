-- uses: bpm_payloads, workout_payloads, profile_payloads
WITH delays AS (
    SELECT topic,
        isoyear(make_timestamp("timestamp" * 1000000)) || '-' || week(make_timestamp("timestamp" * 1000000)) AS iso_week,
        "timestamp" - epoch_us(time) // 1000000 AS delay
    FROM (
        SELECT topic, "timestamp", time FROM bpm_payloads
        UNION ALL SELECT topic, "timestamp", time FROM workout_payloads
        UNION ALL SELECT topic, "timestamp", updated FROM profile_payloads
    )
    WHERE time IS NOT NULL AND "timestamp" BETWEEN 0 AND 253402300799
)
SELECT topic, iso_week, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS late,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays
GROUP BY topic, iso_week
