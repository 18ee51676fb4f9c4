-- uses: bpm_payloads
SELECT device_id, time, heartrate, heartrate BETWEEN 40 AND 220 AS valid
FROM bpm_payloads
WHERE device_id IS NOT NULL AND time IS NOT NULL AND heartrate > 0
QUALIFY row_number() OVER (PARTITION BY device_id, time ORDER BY load_time, heartrate DESC) = 1
