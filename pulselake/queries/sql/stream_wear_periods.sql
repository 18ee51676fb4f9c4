-- uses: placed_readings
SELECT device_id, min(time) AS period_start, max(time) AS period_end, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECOND) OVER (PARTITION BY device_id ORDER BY time) AS period
    FROM (SELECT *, time - lag(time) OVER (PARTITION BY device_id ORDER BY time) AS gap FROM placed_readings)
)
GROUP BY device_id, period
