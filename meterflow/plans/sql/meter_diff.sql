SELECT site, name, ts, "partition", seq, value FROM diffs
