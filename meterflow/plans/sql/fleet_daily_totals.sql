, c AS (
  SELECT site, day, value::DECIMAL(38,10) AS v,
    lateness = 'on_time' AND ((topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2'))) AS e,
    lateness IN ('on_time', 'late_ok') AND topic = 'water' AS w,
    lateness = 'on_time' AND topic = 'thermo' AND name IN ('TH1', 'TH2') AS t,
    lateness = 'on_time' AND topic = 'motion' AS m
  FROM tagged
), report AS (
  SELECT site, day, sum(v) FILTER (WHERE e)::DOUBLE AS energy, sum(v) FILTER (WHERE w)::DOUBLE AS water
  FROM c WHERE e OR w OR t OR m GROUP BY site, day
)
SELECT day, sum(energy::DECIMAL(38,10))::DOUBLE AS energy, sum(water::DECIMAL(38,10))::DOUBLE AS water, count(*) AS sites
FROM report GROUP BY day
