-- uses: proper_visits, silver_users, completed_workouts_paired
WITH clipped AS (
    SELECT mac_address, gym, login, logout,
        epoch_us(greatest(start_time, login)) AS since, epoch_us(least(end_time, logout)) AS until
    FROM proper_visits
    JOIN silver_users USING (mac_address)
    JOIN completed_workouts_paired USING (user_id)
    WHERE since < until
),
fresh AS (
    SELECT *, until - greatest(since, max(until) OVER (
        PARTITION BY mac_address, gym, login, logout ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS micros
    FROM clipped
)
SELECT mac_address, gym, login, logout, count(micros) AS sessions, duration_minutes AS minutes_in_gym,
    sum(greatest(micros, 0)) / 6e7 AS minutes_exercising
FROM proper_visits
LEFT JOIN fresh USING (mac_address, gym, login, logout)
GROUP BY ALL
