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
SELECT file, line_no, line,
  CASE WHEN regexp_full_match(line, '\s*') THEN 'blank' WHEN g_name = '' THEN 'no_match'
       WHEN p_ts IS NULL THEN 'bad_time' ELSE 'bad_number' END AS reason
FROM cp WHERE regexp_full_match(line, '\s*') OR g_name = '' OR p_ts IS NULL OR p_value IS NULL
