-- uses: completed_workouts_paired, user_profile_history
SELECT sessions.user_id, workout_id, session_id, start_time, valid_from AS profile_from,
    floor(date_diff('day', dob, start_time::DATE) / 365.25)::INT AS age, gender, city, state
FROM completed_workouts_paired AS sessions
LEFT JOIN user_profile_history AS versions
    ON versions.user_id = sessions.user_id AND valid_from <= start_time AND coalesce(valid_to, 'infinity') > start_time
