-- uses: bpm_payloads
SELECT vendor, count(DISTINCT device_id) AS devices, count(*) AS messages,
    count(*) FILTER (heartrate IS NULL OR heartrate <= 0) AS unusable,
    count(*) FILTER (heartrate > 0 AND heartrate NOT BETWEEN 40 AND 220) AS implausible,
    (unusable + implausible) / messages AS bad_share
FROM bpm_payloads
LEFT JOIN (SELECT device_id, min(lower(mac_address))[:8] AS vendor FROM registered_users GROUP BY device_id)
    USING (device_id)
WHERE device_id IS NOT NULL
GROUP BY vendor
