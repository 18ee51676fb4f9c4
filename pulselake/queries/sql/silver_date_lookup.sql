SELECT try_cast(regexp_extract(date, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS DATE) AS date,
    try_cast(regexp_extract(COLUMNS('^(week|year|month|dayof.*)$'), '^\s*([+-]?\d+)\s*$', 1) AS INT),
    week_part
FROM date_lookup_raw
