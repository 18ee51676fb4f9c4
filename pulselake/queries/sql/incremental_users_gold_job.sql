-- uses: registered_users=ingest_registrations_csv, gym_logins=ingest_gym_logins_csv
-- uses: multiplex_messages=ingest_multiplex_json, silver_users=users_of_first_wave, gold_gym_summary
SELECT * FROM gold_gym_summary
