, use AS (
  SELECT site, date_trunc('day', ts) - INTERVAL 1 DAY AS day, sum(value::DECIMAL(38,10)) AS used
  FROM diffs WHERE name = 'Ediff' GROUP BY ALL
), dev AS (
  SELECT site, day, sum(value::DECIMAL(38,10)) AS dev FROM tagged
  WHERE lateness = 'on_time' AND topic IN ('electrical', 'hvac') GROUP BY ALL
)
SELECT u.site, 'Ebalance' AS name, u.day, (u.used - coalesce(d.dev, 0))::DOUBLE AS value,
       coalesce(h.horizon >= u.day + INTERVAL 2 DAY, false) AS is_closed
FROM use u LEFT JOIN dev d ON d.site = u.site AND d.day = u.day
LEFT JOIN horizon h ON h.site = u.site AND h.topic = 'totalenergy'
