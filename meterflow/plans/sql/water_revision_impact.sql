SELECT site, day, coalesce(sum(value::DECIMAL(38,10)) FILTER (WHERE lateness = 'on_time'), 0)::DOUBLE AS first_value,
       sum(value::DECIMAL(38,10))::DOUBLE AS final_value,
       count(*) FILTER (WHERE lateness = 'late_ok') AS revisions,
       (sum(value::DECIMAL(38,10)) - coalesce(sum(value::DECIMAL(38,10)) FILTER (WHERE lateness = 'on_time'), 0))::DOUBLE AS change
FROM tagged WHERE topic = 'water' AND lateness IN ('on_time', 'late_ok')
GROUP BY site, day HAVING count(*) FILTER (WHERE lateness = 'late_ok') > 0
