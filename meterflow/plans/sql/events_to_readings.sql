, ev AS (
  SELECT event_id, user_id, event_type, value, date_trunc('minute', ts::TIMESTAMP) AS t0
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    AND (event_type = 'error' OR value IS NOT NULL)
    AND event_type IN ('click', 'view', 'signup', 'purchase', 'error')
), dev AS (
  SELECT 's' || (user_id % 3)::VARCHAR AS site,
    CASE event_type WHEN 'click' THEN 'electrical' WHEN 'view' THEN 'hvac' WHEN 'signup' THEN 'thermo'
                    WHEN 'purchase' THEN 'water' ELSE 'motion' END AS topic,
    CASE event_type WHEN 'click' THEN 'MiAC' || (1 + user_id % 2)::VARCHAR WHEN 'view' THEN 'HVAC' || (1 + user_id % 2)::VARCHAR
                    WHEN 'signup' THEN 'TH' || (1 + user_id % 2)::VARCHAR WHEN 'purchase' THEN 'W1' ELSE 'Mov1' END AS name,
    CASE WHEN event_type = 'purchase' THEN t0 - CASE WHEN event_id % 50 = 0 THEN INTERVAL 240 HOUR
                                                     WHEN event_id % 20 = 1 THEN INTERVAL 48 HOUR
                                                     WHEN event_id % 20 = 2 THEN INTERVAL 84 HOUR
                                                     ELSE INTERVAL 0 HOUR END
         ELSE t0 END AS ts,
    CASE WHEN event_type = 'error' THEN 1.0 ELSE value END AS value,
    0 AS "partition", event_id AS seq
  FROM ev
), inc AS (
  SELECT site, CASE WHEN topic = 'water' THEN 'totalwater' ELSE 'totalenergy' END AS topic, date_trunc('day', ts) AS day,
         sum(value::DECIMAL(18,4)) + CASE WHEN topic = 'water' THEN 10 ELSE 100 END AS inc
  FROM dev WHERE topic IN ('electrical', 'hvac', 'water')
  GROUP BY site, CASE WHEN topic = 'water' THEN 'totalwater' ELSE 'totalenergy' END, date_trunc('day', ts),
           CASE WHEN topic = 'water' THEN 10 ELSE 100 END
)
SELECT site, topic, name, ts, value, "partition", seq FROM dev
UNION ALL
SELECT site, topic, CASE topic WHEN 'totalwater' THEN 'Wtot' ELSE 'Etot' END AS name, day + INTERVAL 1 DAY AS ts,
       (sum(inc) OVER (PARTITION BY site, topic ORDER BY day))::DOUBLE AS value, 0 AS "partition",
       row_number() OVER (PARTITION BY site, topic ORDER BY day) AS seq
FROM inc
