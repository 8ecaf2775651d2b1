SELECT site, topic, day, lateness, count(*) AS n, sum(value::DECIMAL(38,10))::DOUBLE AS total
FROM tagged GROUP BY ALL
