-- uses: silver_user_profile
SELECT 'high' AS clearance, * FROM silver_user_profile
UNION ALL BY NAME SELECT 'medium' AS clearance, * EXCLUDE (dob, street_address) FROM silver_user_profile
UNION ALL BY NAME SELECT 'low' AS clearance, user_id, city, state, zip, updated FROM silver_user_profile
