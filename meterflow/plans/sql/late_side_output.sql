SELECT site, topic, name, ts, value, "partition", seq FROM tagged
WHERE topic = 'water' AND lateness = 'too_late'
