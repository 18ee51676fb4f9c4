-- uses: silver_user_profile, silver_user_bins
SELECT aged.*, aged.age_group <> silver_user_bins.age_group AS differs
FROM (
    SELECT user_id,
        CASE WHEN dob <= DATE '2023-01-31' THEN (20230131 - strftime(dob, '%Y%m%d')::INT) // 10000 END AS age,
        CASE
            WHEN age >= 65 THEN '65+'
            WHEN age >= 50 THEN '50-64'
            WHEN age >= 35 THEN '35-49'
            WHEN age >= 18 THEN '18-34'
            WHEN age >= 0 THEN 'under 18'
            ELSE 'unknown'
        END AS age_group
    FROM silver_user_profile
) AS aged
JOIN silver_user_bins USING (user_id)
