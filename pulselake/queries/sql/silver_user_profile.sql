-- uses: latest_profile_changes
SELECT user_id, born AS dob, sex, gender, first_name, last_name, street_address, city, state, zip, updated
FROM latest_profile_changes
WHERE update_type <> 'delete'
