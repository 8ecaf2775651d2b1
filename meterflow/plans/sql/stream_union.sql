SELECT site, topic, name, ts, CASE WHEN topic = 'totalenergy' THEN value ELSE -value END AS value, "partition", seq
FROM readings WHERE topic IN ('totalenergy', 'electrical', 'hvac')
