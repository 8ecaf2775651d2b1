SELECT t.site, 'W1' AS name, t.day, sum(t.value::DECIMAL(38,10))::DOUBLE AS value,
       coalesce(any_value(h.horizon) >= t.day + INTERVAL 1 DAY, false) AS is_closed
FROM tagged t LEFT JOIN horizon h ON h.site = t.site AND h.topic = t.topic
WHERE t.lateness IN ('on_time', 'late_ok') AND t.topic = 'water'
GROUP BY t.site, t.day
