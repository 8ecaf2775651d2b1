SELECT site, layer, arg_max(category, (version, value)) AS category, name, ts, arg_max(value, (version, value)) AS value
FROM stored_points GROUP BY site, layer, name, ts
