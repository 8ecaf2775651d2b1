SELECT site, topic, name, day, sum(value::DECIMAL(38,10))::DOUBLE AS value FROM tagged
WHERE lateness = 'on_time' AND topic IN ('electrical', 'hvac') GROUP BY ALL
