-- uses: registered_users=ingest_registrations_csv, multiplex_messages=ingest_multiplex_json
-- uses: gold_workout_bpm_summary
SELECT * FROM gold_workout_bpm_summary
