-- uses: relay_messages=relayed_or_buffered, unwrap_relay_messages
SELECT * FROM main.multiplex_messages UNION ALL BY NAME SELECT topic, value FROM unwrap_relay_messages
