-- The data lines of the landed CSV files, each as a list of its fields.
SELECT file_name,
    [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM landing_lines
WHERE file_name LIKE '%.csv' AND trim(line) <> ''
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
