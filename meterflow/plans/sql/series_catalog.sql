SELECT layer, any_value(category) AS category, name, any_value(topic) AS topic, any_value(unit) AS unit,
       any_value(path) AS path,
       count(*) = 1 AND bool_and(path = 'root.' || layer || '.' || category || '.' || name || '.value') AS valid
FROM series_catalog GROUP BY layer, name
