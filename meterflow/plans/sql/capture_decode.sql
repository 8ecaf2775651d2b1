, cl AS (
  SELECT file, line_no, line,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 1) AS g_name,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 2) AS g_time,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 3) AS g_num
  FROM capture_lines
), cp AS (
  SELECT *, CASE WHEN regexp_full_match(g_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(g_time, '%Y-%m-%d %H:%M') END AS p_ts,
            CASE WHEN regexp_full_match(g_num, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(g_num AS DOUBLE) END AS p_value
  FROM cl
)
SELECT file, regexp_extract(file, 'captures/([^/]+)/', 1) AS site, 'water' AS topic, g_name AS name, p_ts AS ts,
       p_value AS value, line_no AS seq
FROM cp WHERE NOT regexp_full_match(line, '\s*') AND g_name <> '' AND p_ts IS NOT NULL AND p_value IS NOT NULL
