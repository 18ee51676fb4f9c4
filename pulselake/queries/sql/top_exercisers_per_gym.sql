-- uses: gold_gym_summary
SELECT gym, month, (row_number() OVER (PARTITION BY gym, month ORDER BY total_minutes DESC, mac_address))::INT AS place,
    mac_address, total_minutes, active_days
FROM (
    SELECT gym, date_trunc('month', date)::DATE AS month, mac_address,
        sum(minutes_exercising) AS total_minutes, count(DISTINCT date) AS active_days
    FROM (SELECT DISTINCT * FROM gold_gym_summary WHERE gym IS NOT NULL AND minutes_exercising > 0)
    GROUP BY ALL
)
QUALIFY place <= 10
