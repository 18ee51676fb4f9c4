-- uses: gold_workout_bpm_summary
SELECT age_group, gender, city, state, count(DISTINCT user_id) AS users, count(*) AS sessions,
    users < 5 AS at_risk, any_value(in_any_city) AS users_without_city
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY age_group, gender, state) AS in_any_city
    FROM gold_workout_bpm_summary
)
GROUP BY age_group, gender, city, state
