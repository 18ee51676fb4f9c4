-- uses: silver_users, silver_gym_logs
SELECT 'registered_users_bz' AS table_name, mac_address FROM registered_users
UNION ALL SELECT 'gym_logins_bz', mac_address FROM gym_logins
UNION ALL SELECT 'users', mac_address FROM silver_users
UNION ALL SELECT 'gym_logs', mac_address FROM silver_gym_logs
