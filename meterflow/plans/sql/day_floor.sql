SELECT site, topic, name, date_trunc('day', ts) AS ts, value, "partition", seq FROM readings
