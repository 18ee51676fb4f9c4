-- uses: multiplex_messages=early_messages, registered_users=early_registrations, rebuilt_table_sizes
SELECT * FROM rebuilt_table_sizes
