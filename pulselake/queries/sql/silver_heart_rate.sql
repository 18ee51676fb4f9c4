-- uses: bpm_payloads
SELECT device_id, time, heartrate, heartrate BETWEEN 40 AND 220 AS valid FROM bpm_payloads WHERE heartrate > 0
