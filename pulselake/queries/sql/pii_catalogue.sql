-- uses: stored_mac_addresses, silver_user_profile
SELECT table_name, 'mac_address' AS column_name, true AS pii, 'high' AS sensitivity,
    'device_identifier' AS data_class, count(mac_address) AS filled_values
FROM unnest(['registered_users_bz', 'gym_logins_bz', 'users', 'gym_logs']) AS masked (table_name)
LEFT JOIN stored_mac_addresses USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'user_profile', 'dob', true, 'high', 'date_of_birth', count(dob) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'sex', true, 'medium', 'demographic', count(sex) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'gender', true, 'medium', 'demographic', count(gender) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'first_name', true, 'medium', 'personal_name', count(first_name) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'last_name', true, 'medium', 'personal_name', count(last_name) FROM silver_user_profile
UNION ALL
SELECT 'user_profile', 'street_address', true, 'high', 'home_address', count(street_address) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'city', true, 'low', 'location', count(city) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'state', true, 'low', 'location', count(state) FROM silver_user_profile
UNION ALL SELECT 'user_profile', 'zip', true, 'low', 'location', count(zip) FROM silver_user_profile
