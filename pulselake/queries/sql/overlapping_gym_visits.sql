-- uses: proper_visits
SELECT *, date_diff('second', login, least(open_until, logout)) AS overlap_seconds
FROM (
    SELECT mac_address, gym, login, logout, max(logout) OVER (
        PARTITION BY mac_address ORDER BY login, logout, gym ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS open_until
    FROM proper_visits
)
WHERE login < open_until
