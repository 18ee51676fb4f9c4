SELECT nullif(topic, '') AS topic, year(date) || '-' || week(date) AS week_part, count(*) AS row_count,
    count(*) FILTER (load_time >= TIMESTAMPTZ '2023-01-04 00:00:00+00') AS added_rows,
    min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *,
        CASE WHEN "timestamp" BETWEEN 0 AND 253402300799 THEN make_timestamp("timestamp" * 1000000)::DATE END AS date
    FROM multiplex_messages
)
GROUP BY ALL
