-- uses: typed_registrations, completed_workouts_paired
WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(registration_timestamp))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM typed_registrations
    WHERE user_id IS NOT NULL AND registration_timestamp IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_week, ((start_time::DATE - cohort_week) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM cohorts
JOIN completed_workouts_paired USING (user_id)
WHERE start_time >= cohort_week
GROUP BY cohort_week, week_no, cohort_users
