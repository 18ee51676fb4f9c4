-- uses: multiplex_messages=early_messages, registered_users=early_registrations, summary_of_streamed_users
SELECT * FROM summary_of_streamed_users
