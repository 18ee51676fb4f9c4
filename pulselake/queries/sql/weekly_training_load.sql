-- uses: session_heart_rate_zones
WITH weeks AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week, sum(seconds) / 60 AS minutes,
        sum(seconds * zone) / 60 AS load
    FROM session_heart_rate_zones
    GROUP BY ALL
),
calendar AS (
    SELECT user_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM weeks
    GROUP BY user_id
)
SELECT user_id, week, minutes, load,
    avg(coalesce(load, 0)) OVER (PARTITION BY user_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
        AS usual_load,
    load / nullif(usual_load, 0) AS load_ratio
FROM calendar
LEFT JOIN weeks USING (user_id, week)
QUALIFY load IS NOT NULL
