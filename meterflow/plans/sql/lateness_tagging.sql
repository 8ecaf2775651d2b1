SELECT site, topic, name, ts, value, "partition", seq, hw, lateness FROM tagged
