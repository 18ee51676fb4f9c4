-- uses: silver_users=stream_users_merge, gold_workout_bpm_summary
SELECT * FROM gold_workout_bpm_summary
