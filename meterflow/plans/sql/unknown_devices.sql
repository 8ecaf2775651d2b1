SELECT site, topic, name, count(*) AS n FROM readings
WHERE topic IN ('electrical', 'hvac', 'thermo')
  AND NOT ((topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2'))
        OR (topic = 'thermo' AND name IN ('TH1', 'TH2')))
GROUP BY ALL
