-- uses: silver_gym_logs
SELECT DISTINCT *
FROM silver_gym_logs
WHERE mac_address IS NOT NULL AND gym IS NOT NULL AND logout > login
