-- uses: proper_visits
WITH open_days AS (
    SELECT gym, login, logout,
        unnest(generate_series(login::DATE, (logout - INTERVAL 1 SECOND)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM proper_visits
),
instants AS (
    SELECT gym, midnight, instant, count(*) AS visits, count(*) FILTER (login <= instant AND instant < logout) AS present
    FROM (SELECT DISTINCT gym, midnight, greatest(login, midnight) AS instant FROM open_days)
    JOIN open_days USING (gym, midnight)
    GROUP BY gym, midnight, instant
)
SELECT gym, midnight::DATE AS date, visits, present AS peak_visits, instant AS peak_time
FROM instants
QUALIFY row_number() OVER (PARTITION BY gym, midnight ORDER BY present DESC, instant) = 1
