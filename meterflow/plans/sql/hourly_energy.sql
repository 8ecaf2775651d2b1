, hourly AS (
  SELECT *, date_trunc('hour', ts) AS hour FROM scanned WHERE topic IN ('electrical', 'hvac')
)
SELECT site, name, hour, sum(value::DECIMAL(38,10))::DOUBLE AS value FROM hourly
WHERE (hw IS NULL OR hw < hour + INTERVAL 1 HOUR)
  AND ((topic = 'electrical' AND name IN ('MiAC1', 'MiAC2')) OR (topic = 'hvac' AND name IN ('HVAC1', 'HVAC2')))
GROUP BY ALL
