WITH loads AS (
    SELECT feed, make_timestamp(epoch_us(load_time))::DATE AS load_date
    FROM (
        SELECT 'registered_users' AS feed, load_time FROM registered_users
        UNION ALL SELECT 'gym_logins', load_time FROM gym_logins
        UNION ALL SELECT topic, load_time FROM multiplex_messages WHERE topic IN ('bpm', 'workout', 'user_info')
    )
),
days AS (
    SELECT feed, unnest(generate_series(min(load_date), (SELECT max(load_date) FROM loads), INTERVAL 1 DAY))::DATE
        AS load_date
    FROM loads
    GROUP BY feed
)
SELECT feed, load_date, count(loads.feed) AS row_count,
    median(row_count) OVER (PARTITION BY feed ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN coalesce(usual_rows, 0) = 0 THEN 'no_baseline'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS status
FROM days
LEFT JOIN loads USING (feed, load_date)
GROUP BY feed, load_date
