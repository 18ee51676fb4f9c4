-- uses: silver_heart_rate
SELECT * FROM silver_heart_rate WHERE device_id IS NOT NULL AND time IS NOT NULL
