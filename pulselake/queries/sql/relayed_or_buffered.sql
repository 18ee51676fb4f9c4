SELECT * FROM main.relay_messages UNION ALL BY NAME SELECT * FROM relay_backlog
