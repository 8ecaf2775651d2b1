, d AS (SELECT DISTINCT site, topic, day FROM scanned WHERE topic IN ('totalenergy', 'totalwater')),
span AS (SELECT site, topic, min(day) AS f, max(day) AS l FROM d GROUP BY ALL),
cal AS (SELECT site, topic, unnest(generate_series(f + INTERVAL 1 DAY, l - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
        FROM span WHERE l > f + INTERVAL 1 DAY)
SELECT site, topic, day FROM cal ANTI JOIN d USING (site, topic, day)
