SELECT site, name, date_trunc('day', ts) - INTERVAL 1 DAY AS day, sum(value::DECIMAL(38,10))::DOUBLE AS value
FROM diffs GROUP BY ALL
