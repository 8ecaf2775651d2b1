SELECT site, topic, name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       max(ts) < (SELECT max(ts) FROM readings) - INTERVAL 1 DAY AS silent
FROM readings GROUP BY ALL
