-- uses: placed_readings, silver_users
SELECT DISTINCT user_id, device_id, time, heartrate
FROM placed_readings
JOIN silver_users USING (device_id)
WHERE valid AND user_id IS NOT NULL
