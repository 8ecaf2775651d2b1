SELECT site, topic, name, ts, value, count(*) AS copies FROM readings GROUP BY ALL HAVING count(*) >= 2
