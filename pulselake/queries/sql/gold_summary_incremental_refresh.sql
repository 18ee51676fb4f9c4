-- uses: gold_workout_bpm_summary, recordings_before_refresh
SELECT * FROM gold_workout_bpm_summary LEFT JOIN recordings_before_refresh USING (user_id, workout_id, session_id)
