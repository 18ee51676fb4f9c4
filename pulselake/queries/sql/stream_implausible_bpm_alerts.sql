-- uses: placed_readings
SELECT device_id, min(time) AS first_time, max(time) AS last_time, count(*) AS readings,
    min(rate) AS min_bpm, max(rate) AS max_bpm
FROM (
    SELECT *, count(*) FILTER (rate BETWEEN 40 AND 220) OVER (PARTITION BY device_id ORDER BY time) AS plausible_so_far
    FROM (SELECT device_id, time, max(heartrate) AS rate FROM placed_readings GROUP BY ALL)
)
WHERE rate NOT BETWEEN 40 AND 220
GROUP BY device_id, plausible_so_far
HAVING count(*) >= 3
