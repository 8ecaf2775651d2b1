SELECT t.site, t.name, t.day, (sum(t.value::DECIMAL(38,10))::DOUBLE / count(*)) AS value,
       coalesce(any_value(h.horizon) >= t.day + INTERVAL 1 DAY, false) AS is_closed
FROM tagged t LEFT JOIN horizon h ON h.site = t.site AND h.topic = t.topic
WHERE t.lateness = 'on_time' AND t.topic = 'thermo' AND t.name IN ('TH1', 'TH2')
GROUP BY t.site, t.name, t.day
