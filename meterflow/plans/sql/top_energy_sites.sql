, c AS (
  SELECT site, day, value::DECIMAL(38,10) AS v
  FROM tagged WHERE lateness = 'on_time'
    AND ((topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2')))
), report AS (SELECT site, day, sum(v)::DOUBLE AS energy FROM c GROUP BY site, day),
ranked AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY energy DESC, site ASC)::INTEGER AS rank, site, energy FROM report)
SELECT day, rank, site, energy FROM ranked WHERE rank <= 10
