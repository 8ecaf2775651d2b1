, p AS (
  SELECT site, name, ts, date_trunc('day', ts) AS day, arg_max(value, (version, value)) AS value FROM stored_points WHERE layer = 'raw' GROUP BY site, name, ts
), r AS (
  SELECT site, name, day AS ts, sum(value::DECIMAL(38,10))::DOUBLE AS value FROM p
  WHERE name IN ('MiAC1', 'MiAC2', 'HVAC1', 'HVAC2', 'W1', 'Mov1') GROUP BY ALL
  UNION ALL SELECT site, name, day, sum(value::DECIMAL(38,10))::DOUBLE / count(*) FROM p WHERE name IN ('TH1', 'TH2') GROUP BY ALL
  UNION ALL SELECT site, 'Eleak', day, sum(CASE name WHEN 'Etot' THEN value ELSE -value END::DECIMAL(38,10))::DOUBLE FROM p
  WHERE name IN ('Etot', 'MiAC1', 'MiAC2', 'HVAC1', 'HVAC2') GROUP BY ALL
  UNION ALL SELECT site, 'Wleak', day, sum(CASE name WHEN 'Wtot' THEN value ELSE -value END::DECIMAL(38,10))::DOUBLE FROM p WHERE name IN ('Wtot', 'W1') GROUP BY ALL
  UNION ALL SELECT site, name, ts, value FROM p WHERE name IN ('Etot', 'Wtot')
  UNION ALL SELECT site, CASE name WHEN 'Etot' THEN 'Ediff' ELSE 'Wdiff' END, ts,
    (value::DECIMAL(38,10) - coalesce(lag(value) OVER (PARTITION BY site, name ORDER BY ts), 0)::DECIMAL(38,10))::DOUBLE FROM p WHERE name IN ('Etot', 'Wtot')
)
SELECT site, layer, category, name, ts, value FROM r JOIN (SELECT DISTINCT layer, category, name FROM series_catalog WHERE layer = 'processed') USING (name)
