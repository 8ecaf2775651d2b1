SELECT site, 'processed' AS layer, CASE topic WHEN 'totalenergy' THEN 'electrical' ELSE 'water' END AS category,
       CASE topic WHEN 'totalenergy' THEN 'Etot' ELSE 'Wtot' END AS name, ts,
       arg_max(value, (seq, "partition")) AS value
FROM readings WHERE topic IN ('totalenergy', 'totalwater')
GROUP BY ALL
