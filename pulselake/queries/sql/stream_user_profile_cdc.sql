-- uses: silver_user_profile
SELECT * FROM silver_user_profile
