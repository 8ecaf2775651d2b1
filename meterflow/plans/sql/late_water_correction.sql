SELECT site, day, count(*) FILTER (lateness = 'too_late') AS readings,
       (sum(value::DECIMAL(38,10)) FILTER (lateness <> 'too_late'))::DOUBLE AS before,
       (sum(value::DECIMAL(38,10)) FILTER (lateness = 'too_late'))::DOUBLE AS late,
       sum(value::DECIMAL(38,10))::DOUBLE AS after
FROM tagged WHERE topic = 'water' GROUP BY ALL HAVING count(*) FILTER (lateness = 'too_late') > 0
