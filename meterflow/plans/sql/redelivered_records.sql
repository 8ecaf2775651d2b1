SELECT topic, "partition", "offset", count(*) AS copies FROM sensor_messages GROUP BY ALL HAVING count(*) >= 2
