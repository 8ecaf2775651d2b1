, n AS (
  SELECT site, time_bucket(INTERVAL 30 MINUTE, ts) AS slot, ts, seq, "partition", value, value::DECIMAL(38,10) AS v,
    CASE WHEN topic = 'water' THEN 'W1' WHEN topic = 'motion' THEN 'Mov1' WHEN topic = 'totalenergy' THEN 'Etot' WHEN topic = 'totalwater' THEN 'Wtot'
         WHEN topic || name IN ('electricalMiAC1', 'electricalMiAC2', 'hvacHVAC1', 'hvacHVAC2', 'thermoTH1', 'thermoTH2') THEN name END AS s
  FROM readings
), w AS (
  SELECT site, slot,
    sum(v) FILTER (WHERE s = 'MiAC1')::DOUBLE AS "MiAC1", sum(v) FILTER (WHERE s = 'MiAC2')::DOUBLE AS "MiAC2",
    sum(v) FILTER (WHERE s = 'HVAC1')::DOUBLE AS "HVAC1", sum(v) FILTER (WHERE s = 'HVAC2')::DOUBLE AS "HVAC2",
    sum(v) FILTER (WHERE s = 'TH1')::DOUBLE / nullif(count(*) FILTER (WHERE s = 'TH1'), 0) AS t1,
    sum(v) FILTER (WHERE s = 'TH2')::DOUBLE / nullif(count(*) FILTER (WHERE s = 'TH2'), 0) AS t2,
    sum(v) FILTER (WHERE s = 'W1')::DOUBLE AS "W1", sum(v) FILTER (WHERE s = 'Mov1')::DOUBLE AS "Mov1",
    arg_max(value, (ts, seq, "partition")) FILTER (WHERE s = 'Etot') AS e, arg_max(value, (ts, seq, "partition")) FILTER (WHERE s = 'Wtot') AS w
  FROM n WHERE s IS NOT NULL GROUP BY site, slot
)
SELECT site, slot, "MiAC1", "MiAC2", "HVAC1", "HVAC2",
  last_value(t1 IGNORE NULLS) OVER p AS "TH1", last_value(t2 IGNORE NULLS) OVER p AS "TH2", "W1", "Mov1",
  last_value(e IGNORE NULLS) OVER p AS "Etot", last_value(w IGNORE NULLS) OVER p AS "Wtot"
FROM w WINDOW p AS (PARTITION BY site ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
