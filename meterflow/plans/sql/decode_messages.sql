SELECT site, topic, name, ts, value, "partition", seq FROM readings
