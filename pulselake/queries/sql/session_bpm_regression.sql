-- uses: workout_bpm_summary_dedup, profile_ages
WITH centred AS (
    SELECT user_id, workout_id, session_id, age, avg_bpm,
        avg(avg_bpm) OVER kind AS kind_bpm, age - avg(age) OVER kind AS older_by
    FROM workout_bpm_summary_dedup
    JOIN profile_ages USING (user_id)
    WHERE dob <= DATE '2023-01-31'
    WINDOW kind AS (PARTITION BY workout_id)
)
SELECT * EXCLUDE (kind_bpm, older_by),
    kind_bpm + older_by * (
        SELECT coalesce(sum(older_by * (avg_bpm - kind_bpm)) / nullif(sum(older_by ** 2), 0), 0) FROM centred
    ) AS expected_bpm
FROM centred
