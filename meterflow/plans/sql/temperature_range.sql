SELECT site, name, day, min(value) AS low, max(value) AS high, count(*) AS n FROM tagged
WHERE lateness = 'on_time' AND topic = 'thermo' AND name IN ('TH1', 'TH2') GROUP BY ALL
