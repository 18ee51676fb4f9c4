-- uses: silver_user_profile
SELECT *, floor(date_diff('day', dob, DATE '2023-01-31') / 365.25)::INT AS age FROM silver_user_profile
