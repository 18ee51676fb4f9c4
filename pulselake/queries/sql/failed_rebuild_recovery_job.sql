SELECT stage, table_name, row_count, senders
FROM (VALUES ('initial', 0), ('bronze_failed', 0), ('silver_failed', 1), ('gold_failed', 2), ('recovered', 3))
    AS runs (stage, steps_done)
JOIN (SELECT *, false AS is_new FROM {{early_table_sizes}} UNION ALL SELECT *, true FROM {{rebuilt_table_sizes}})
    ON is_new = (step <= steps_done)
