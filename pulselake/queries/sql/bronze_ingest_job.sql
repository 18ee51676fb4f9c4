-- uses: stream_bronze_ingest
SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count, count(file_name) AS file_count
FROM unnest(['registered_users_bz', 'gym_logins_bz', 'kafka_multiplex_bz']) AS bronze (table_name)
LEFT JOIN stream_bronze_ingest USING (table_name)
GROUP BY table_name
