-- uses: placed_readings
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, time) AS window_start,
    min(heartrate) AS min_bpm, avg(heartrate) AS avg_bpm, max(heartrate) AS max_bpm, count(*) AS num_recordings,
    count(*) FILTER (NOT valid) AS implausible
FROM placed_readings
GROUP BY ALL
