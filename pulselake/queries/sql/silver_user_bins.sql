-- uses: profile_ages
SELECT user_id,
    CASE
        WHEN age < 18 THEN 'under 18'
        WHEN age < 35 THEN '18-34'
        WHEN age < 50 THEN '35-49'
        WHEN age < 65 THEN '50-64'
        ELSE '65+'
    END AS age_group,
    gender, city, state
FROM profile_ages
