SELECT site, raw_topic AS topic, CASE WHEN reason IS NULL THEN date_trunc('day', p_ts) END AS day, count(*) AS n
FROM checked GROUP BY ALL
