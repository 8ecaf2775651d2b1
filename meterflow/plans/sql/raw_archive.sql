, mapped AS (
  SELECT site, ts, value, seq, "partition",
    CASE WHEN topic = 'water' THEN 'W1' WHEN topic = 'motion' THEN 'Mov1' WHEN topic = 'totalenergy' THEN 'Etot'
         WHEN topic = 'totalwater' THEN 'Wtot'
         WHEN (topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2'))
           OR (topic = 'thermo' AND name IN ('TH1', 'TH2')) THEN name END AS series
  FROM readings
)
SELECT m.site, 'raw' AS layer, any_value(c.category) AS category, m.series AS name, m.ts,
       arg_max(m.value, (m.seq, m."partition")) AS value
FROM mapped m JOIN series_catalog c ON c.layer = 'raw' AND c.name = m.series
GROUP BY m.site, m.series, m.ts
