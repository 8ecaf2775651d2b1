, points AS (
  SELECT site, CASE topic WHEN 'totalenergy' THEN 'Etot' ELSE 'Wtot' END AS name, ts, arg_max(value, (seq, "partition")) AS value
  FROM readings WHERE topic IN ('totalenergy', 'totalwater') GROUP BY ALL
),
spans AS (
  SELECT *, lead(ts) OVER w AS until, lead(value) OVER w AS after
  FROM points WINDOW w AS (PARTITION BY site, name ORDER BY ts)
),
parts AS (
  SELECT *, unnest(generate_series(date_trunc('month', ts), date_trunc('month', until), INTERVAL 1 MONTH)) AS month
  FROM spans WHERE until IS NOT NULL
),
shares AS (
  SELECT *, epoch(least(until, month + INTERVAL 1 MONTH)) - epoch(greatest(ts, month)) AS inside, epoch(until) - epoch(ts) AS length
  FROM parts
)
SELECT site, name, month,
       sum((CASE WHEN after < value THEN after ELSE after - value END) * inside / length) AS consumption,
       sum(inside) / 86400 AS measured_days,
       count(*) FILTER (after < value AND month = date_trunc('month', ts)) AS restarts
FROM shares WHERE inside > 0 GROUP BY ALL
