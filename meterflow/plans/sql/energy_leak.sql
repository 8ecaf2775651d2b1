, hz AS (
  SELECT site, CASE WHEN count(DISTINCT topic) = 3 THEN min(horizon) END AS horizon
  FROM horizon WHERE topic IN ('totalenergy', 'electrical', 'hvac') GROUP BY site
)
SELECT t.site, 'Eleak' AS name, t.day,
       sum(CASE WHEN t.topic = 'totalenergy' THEN t.value::DECIMAL(38,10) ELSE -t.value::DECIMAL(38,10) END)::DOUBLE AS value,
       coalesce(any_value(hz.horizon) >= t.day + INTERVAL 1 DAY, false) AS is_closed
FROM tagged t LEFT JOIN hz ON hz.site = t.site
WHERE t.lateness = 'on_time' AND t.topic IN ('totalenergy', 'electrical', 'hvac')
GROUP BY t.site, t.day
