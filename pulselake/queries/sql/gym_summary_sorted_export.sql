-- uses: gold_gym_summary
SELECT row_number() OVER (
    ORDER BY date, gym NULLS FIRST, mac_address, session_id, workout_id, minutes_in_gym, minutes_exercising NULLS FIRST
) AS "position", *
FROM gold_gym_summary
