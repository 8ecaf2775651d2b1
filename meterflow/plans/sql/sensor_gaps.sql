, t AS (SELECT DISTINCT site, topic, name, ts FROM readings WHERE topic IN ('electrical', 'hvac', 'thermo', 'water')),
p AS (SELECT site, topic, name, ts AS gap_start, lead(ts) OVER (PARTITION BY site, topic, name ORDER BY ts) AS gap_end FROM t)
SELECT site, topic, name, gap_start, gap_end, floor(epoch(gap_end - gap_start) / 60)::BIGINT AS minutes
FROM p WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 2 HOUR
