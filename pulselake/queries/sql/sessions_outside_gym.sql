-- uses: completed_workouts_paired, silver_users, silver_gym_logs
SELECT sessions.*,
    CASE
        WHEN holder.mac_address IS NULL THEN 'no_band'
        WHEN holder.mac_address IN (SELECT mac_address FROM silver_gym_logs) THEN 'between_visits'
        ELSE 'never_visited'
    END AS reason
FROM completed_workouts_paired AS sessions
LEFT JOIN silver_users AS holder USING (user_id)
WHERE NOT EXISTS (
    FROM silver_gym_logs AS visit
    WHERE visit.mac_address = holder.mac_address AND start_time BETWEEN login AND logout
)
