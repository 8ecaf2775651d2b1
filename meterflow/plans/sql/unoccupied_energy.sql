, moves AS (SELECT DISTINCT site, ts FROM readings WHERE topic = 'motion'),
energy AS (
  SELECT site, ts, value::DECIMAL(38,10) AS value FROM readings
  WHERE topic IN ('electrical', 'hvac') AND site IN (SELECT site FROM moves)
),
around AS (
  SELECT e.site, e.ts, e.value, b.ts AS before FROM energy e ASOF LEFT JOIN moves b ON e.site = b.site AND e.ts >= b.ts
),
both_sides AS (
  SELECT e.*, a.ts AS after FROM around e ASOF LEFT JOIN moves a ON e.site = a.site AND e.ts <= a.ts
)
SELECT site, date_trunc('day', ts) AS day, sum(value)::DOUBLE AS energy,
       coalesce(sum(value) FILTER (coalesce(before < ts - INTERVAL 1 HOUR, true) AND coalesce(after > ts + INTERVAL 1 HOUR, true)), 0)::DOUBLE AS unoccupied
FROM both_sides GROUP BY ALL
