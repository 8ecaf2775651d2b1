SELECT site, 'Waterlate' AS name, day, arg_max(value, (seq, "partition")) AS value FROM tagged
WHERE topic = 'water' AND lateness = 'too_late' GROUP BY site, day
