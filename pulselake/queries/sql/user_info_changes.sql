-- uses: profile_payloads
SELECT "partition", "offset", update_type, user_id, dob, sex, gender, first_name, last_name,
    street_address, city, state, zip, updated
FROM profile_payloads
WHERE user_id IS NOT NULL
