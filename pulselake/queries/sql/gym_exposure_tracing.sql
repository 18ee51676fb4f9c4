-- uses: proper_visits
WITH RECURSIVE sources AS (
    SELECT mac_address, min(login) AS exposed_at
    FROM proper_visits
    WHERE login::DATE = (SELECT min(login::DATE) FROM proper_visits WHERE login >= DATE '2023-01-02')
    GROUP BY mac_address
),
meetings AS (
    SELECT a.mac_address, b.mac_address AS met, greatest(a.login, b.login) AS since, least(a.logout, b.logout) AS until
    FROM proper_visits AS a
    JOIN proper_visits AS b ON a.gym = b.gym AND a.login < b.logout AND b.login < a.logout
    WHERE a.mac_address <> b.mac_address
),
exposures (mac_address, exposed_at) USING KEY (mac_address) AS (
    SELECT * FROM sources
    UNION ALL
    SELECT met, min(greatest(since, carrier.exposed_at + INTERVAL 48 HOUR)) AS contact
    FROM exposures AS carrier
    JOIN meetings USING (mac_address)
    LEFT JOIN recurring.exposures AS known ON known.mac_address = met
    WHERE carrier.exposed_at + INTERVAL 48 HOUR < until
    GROUP BY met
    HAVING contact < coalesce(min(known.exposed_at), 'infinity')
)
SELECT *, mac_address IN (SELECT mac_address FROM sources) AS is_source FROM exposures
