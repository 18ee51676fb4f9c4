-- uses: workout_bpm_summary_dedup
SELECT grouping(age_group, gender, state)::INT AS level, age_group, gender, state,
    count(DISTINCT user_id) AS users, count(*) AS sessions, sum(num_recordings)::BIGINT AS recordings,
    sum(avg_bpm * num_recordings) / sum(num_recordings) AS avg_bpm, max(max_bpm) AS max_bpm
FROM workout_bpm_summary_dedup
GROUP BY CUBE (age_group, gender, state)
HAVING count(*) > 0
