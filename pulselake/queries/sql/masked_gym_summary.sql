-- uses: gold_gym_summary
SELECT * REPLACE (mac_address[:8] || ':XX:XX:XX' AS mac_address) FROM gold_gym_summary
