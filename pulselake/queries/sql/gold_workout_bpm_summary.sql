-- uses: session_bpm_stats, silver_completed_workouts, silver_user_bins
SELECT user_id, workout_id, session_id, age_group, gender, city, state, min_bpm, avg_bpm, max_bpm,
    num_recordings * pairs AS num_recordings
FROM session_bpm_stats
NATURAL JOIN (SELECT user_id, workout_id, session_id, count(*) AS pairs FROM silver_completed_workouts GROUP BY ALL)
NATURAL JOIN silver_user_bins
