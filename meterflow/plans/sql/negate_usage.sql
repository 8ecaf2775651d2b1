SELECT site, topic, name, ts, -value AS value, "partition", seq FROM readings WHERE topic IN ('electrical', 'hvac')
