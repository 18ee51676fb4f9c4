SELECT * FROM main.multiplex_messages WHERE load_time < TIMESTAMPTZ '2023-01-04 00:00:00+00'
