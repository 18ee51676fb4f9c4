-- uses: profile_payloads
WITH counting AS (
    SELECT *
    FROM profile_payloads
    WHERE user_id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, updated ORDER BY "offset" DESC NULLS LAST, value DESC) = 1
)
SELECT user_id, updated AS valid_from, lead(updated) OVER (PARTITION BY user_id ORDER BY updated) AS valid_to,
    valid_to IS NULL AS is_current, born AS dob, gender, city, state
FROM counting
QUALIFY update_type <> 'delete'
