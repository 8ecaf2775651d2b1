, cl AS (
  SELECT file, line_no, line,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 1) AS g_name,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 2) AS g_time,
    regexp_extract(line, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 3) AS g_num
  FROM capture_lines
), cp AS (
  SELECT *, CASE WHEN regexp_full_match(g_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(g_time, '%Y-%m-%d %H:%M') END AS ts,
            CASE WHEN regexp_full_match(g_num, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(g_num AS DOUBLE) END AS value
  FROM cl
), good AS (
  SELECT file, regexp_extract(file, 'captures/([^/]+)/', 1) AS site, line_no, ts, value, date_trunc('day', ts) AS day
  FROM cp WHERE NOT regexp_full_match(line, '\s*') AND g_name <> '' AND ts IS NOT NULL AND value IS NOT NULL
), t AS (
  SELECT *, max(ts) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM good
), c AS (
  SELECT *, CASE WHEN hw IS NULL OR hw < day + INTERVAL 1 DAY THEN 'on_time'
                 WHEN hw < day + INTERVAL 4 DAY THEN 'late_ok' ELSE 'too_late' END AS lateness FROM t
)
SELECT file, lateness, count(*) AS n FROM c GROUP BY file, lateness
