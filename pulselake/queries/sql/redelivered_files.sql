SELECT source_file, count(*) AS messages, count(*) FILTER (delivery > 1) AS repeats,
    repeats / messages AS repeated_share
FROM (
    SELECT source_file, row_number() OVER (PARTITION BY topic, value ORDER BY load_time, source_file) AS delivery
    FROM multiplex_messages
    WHERE value IS NOT NULL
)
GROUP BY source_file
