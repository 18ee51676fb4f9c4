-- uses: lineage_balance_sheet
SELECT ['setup', 'landed', 'bronze', 'silver', 'gold'][step] AS stage,
    if(step > 1, sum(total) FILTER (tier = 'raw'), 0)::BIGINT AS raw_files,
    if(step > 2, sum(total) FILTER (tier = 'bronze'), 0)::BIGINT AS bronze_rows,
    if(step > 3, min(total) FILTER (metric IN ('gym_logs', 'workout_bpm')), 0) AS silver_rows,
    if(step > 4, min(total) FILTER (tier = 'gold'), 0) AS gold_rows,
    CASE
        WHEN gold_rows > 0 THEN 'healthy'
        WHEN raw_files = 0 THEN 'no_raw_files'
        WHEN bronze_rows = 0 THEN 'bronze_skipped'
        WHEN silver_rows = 0 THEN 'silver_dropped'
        ELSE 'gold_dropped'
    END AS status
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM lineage_balance_sheet)
GROUP BY step
