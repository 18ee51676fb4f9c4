-- uses: profile_payloads
SELECT *
FROM profile_payloads
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY updated DESC NULLS LAST, "offset" DESC NULLS LAST, value DESC
) = 1
