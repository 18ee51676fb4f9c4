-- uses: proper_visits, silver_date_lookup
SELECT gym, week_part, count(*) AS visits, count(DISTINCT mac_address) AS visitors,
    sum(duration_minutes) AS total_minutes, median(duration_minutes) AS median_minutes
FROM proper_visits
LEFT JOIN (SELECT date, min(week_part) AS week_part FROM silver_date_lookup GROUP BY date) ON date = login::DATE
GROUP BY gym, week_part
