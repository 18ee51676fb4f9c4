SELECT * FROM main.registered_users WHERE load_time < TIMESTAMPTZ '2023-01-04 00:00:00+00'
