-- uses: silver_workout_bpm, silver_completed_workouts, silver_user_bins
SELECT 'completed_workouts' AS link,
    (SELECT count(*) FROM silver_workout_bpm) AS left_rows,
    (SELECT count(*) FROM silver_completed_workouts) AS right_rows,
    (SELECT count(*) FROM silver_workout_bpm JOIN silver_completed_workouts
        USING (user_id, workout_id, session_id)) AS joined_rows,
    (SELECT count(*) FROM silver_workout_bpm ANTI JOIN silver_completed_workouts
        USING (user_id, workout_id, session_id)) AS left_unmatched,
    (SELECT count(*) FROM silver_completed_workouts ANTI JOIN silver_workout_bpm
        USING (user_id, workout_id, session_id)) AS right_unmatched
UNION ALL
SELECT 'user_bins',
    (SELECT count(*) FROM silver_workout_bpm),
    (SELECT count(*) FROM silver_user_bins),
    (SELECT count(*) FROM silver_workout_bpm JOIN silver_user_bins USING (user_id)),
    (SELECT count(*) FROM silver_workout_bpm ANTI JOIN silver_user_bins USING (user_id)),
    (SELECT count(*) FROM silver_user_bins ANTI JOIN silver_workout_bpm USING (user_id))
