-- Each message with `doc`: its payload if that is a JSON object, else null.
SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') THEN value::JSON END AS doc
FROM multiplex_messages
