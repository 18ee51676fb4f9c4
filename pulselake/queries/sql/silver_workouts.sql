-- uses: workout_payloads
SELECT user_id, workout_id, time, action, session_id
FROM workout_payloads
WHERE coalesce(user_id, workout_id, session_id) IS NOT NULL OR time IS NOT NULL OR action IS NOT NULL
