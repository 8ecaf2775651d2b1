, dev AS (
  SELECT t.site, t.topic, t.name, t.day, t.value, t.lateness, h.horizon FROM tagged t
  LEFT JOIN horizon h ON h.site = t.site AND h.topic = t.topic
), daily AS (
  SELECT site, name, day AS ts, sum(value::DECIMAL(38,10))::DOUBLE AS value FROM dev
  WHERE lateness = 'on_time' AND ((topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2')))
  GROUP BY ALL
  UNION ALL
  SELECT site, name, day, sum(value::DECIMAL(38,10))::DOUBLE / count(*) FROM dev
  WHERE lateness = 'on_time' AND topic = 'thermo' AND name IN ('TH1', 'TH2') GROUP BY ALL
  UNION ALL
  SELECT site, 'Mov1', day, sum(value::DECIMAL(38,10))::DOUBLE FROM dev WHERE lateness = 'on_time' AND topic = 'motion' GROUP BY ALL
  UNION ALL
  SELECT site, 'W1', day, sum(value::DECIMAL(38,10))::DOUBLE FROM tagged
  WHERE lateness IN ('on_time', 'late_ok') AND topic = 'water' GROUP BY ALL
  UNION ALL
  SELECT site, 'Eleak', day, sum(CASE WHEN topic = 'totalenergy' THEN value::DECIMAL(38,10) ELSE -value::DECIMAL(38,10) END)::DOUBLE
  FROM tagged WHERE lateness = 'on_time' AND topic IN ('totalenergy', 'electrical', 'hvac') GROUP BY ALL
  UNION ALL
  SELECT site, 'Wleak', day, sum(CASE WHEN topic = 'totalwater' THEN value::DECIMAL(38,10) ELSE -value::DECIMAL(38,10) END)::DOUBLE
  FROM tagged WHERE lateness = 'on_time' AND topic IN ('totalwater', 'water') GROUP BY ALL
  UNION ALL
  SELECT site, 'Waterlate', day, arg_max(value, (seq, "partition")) FROM tagged
  WHERE topic = 'water' AND lateness = 'too_late' GROUP BY ALL
  UNION ALL
  SELECT site, CASE topic WHEN 'totalenergy' THEN 'Etot' ELSE 'Wtot' END, ts, arg_max(value, (seq, "partition"))
  FROM readings WHERE topic IN ('totalenergy', 'totalwater') GROUP BY ALL
  UNION ALL
  SELECT site, name, ts, arg_max(value, (seq, "partition")) FROM diffs GROUP BY ALL
), raw AS (
  SELECT site, ts, value, seq, "partition",
    CASE WHEN topic = 'water' THEN 'W1' WHEN topic = 'motion' THEN 'Mov1' WHEN topic = 'totalenergy' THEN 'Etot'
         WHEN topic = 'totalwater' THEN 'Wtot'
         WHEN (topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2'))
           OR (topic = 'thermo' AND name IN ('TH1', 'TH2')) THEN name END AS series
  FROM readings
), points AS (
  SELECT site, 'processed' AS layer, name, ts, value FROM daily
  UNION ALL
  SELECT site, 'raw', series, ts, arg_max(value, (seq, "partition")) FROM raw WHERE series IS NOT NULL GROUP BY site, series, ts
)
SELECT p.site, p.layer, c.category, p.name, p.ts, p.value
FROM points p JOIN (SELECT DISTINCT layer, name, category FROM series_catalog) c ON c.layer = p.layer AND c.name = p.name
