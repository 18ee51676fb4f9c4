-- uses: profile_payloads, silver_user_profile
WITH earlier AS (
    SELECT user_id, (user_id, born, sex, gender, first_name, last_name, street_address, city, state, zip, updated) AS was
    FROM profile_payloads
    WHERE user_id IS NOT NULL AND load_time < TIMESTAMPTZ '2023-01-04 00:00:00+00'
    QUALIFY update_type <> 'delete' AND row_number() OVER (
        PARTITION BY user_id ORDER BY updated DESC NULLS LAST, "offset" DESC NULLS LAST, value DESC
    ) = 1
)
SELECT user_id, later.* EXCLUDE (user_id),
    CASE
        WHEN earlier.user_id IS NULL THEN 'inserted'
        WHEN later.user_id IS NULL THEN 'deleted'
        WHEN was IS DISTINCT FROM
            (user_id, dob, sex, gender, first_name, last_name, street_address, city, state, zip, updated)
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM earlier
FULL JOIN silver_user_profile AS later USING (user_id)
