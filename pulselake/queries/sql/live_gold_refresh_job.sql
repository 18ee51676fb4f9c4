SELECT 1 AS refresh, * FROM {{early_summary_of_streamed_users}}
UNION ALL
SELECT 2, * FROM {{summary_of_streamed_users}}
