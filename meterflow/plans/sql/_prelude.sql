-- Shared definitions: distinct records, decoded fields, readings, arrival-order
-- state (hw, previous value) and lateness classes, and each topic's newest ts.
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM sensor_messages
),
dec AS (
  SELECT coalesce(decode(key), 'default') AS site,
         CASE WHEN starts_with(topic, 'sensors.') THEN substr(topic, 9) ELSE topic END AS topic,
         topic AS raw_topic, "partition", "offset" AS seq, value IS NULL AS is_null,
         try(decode(value)) AS txt, value AS raw_value, decode(key) AS key_text
  FROM msg
),
grp AS (
  SELECT *,
    regexp_extract(txt, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 1) AS g_name,
    regexp_extract(txt, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 2) AS g_time,
    regexp_extract(txt, '\(''(\w+)'', ''([0-9 :-]+)'', ([0-9.-]+)\)', 3) AS g_num
  FROM dec
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(g_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(g_time, '%Y-%m-%d %H:%M') END AS p_ts,
    CASE WHEN regexp_full_match(g_num, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(g_num AS DOUBLE) END AS p_value
  FROM grp
),
checked AS (
  SELECT *,
    CASE WHEN is_null THEN 'null_value'
         WHEN txt IS NULL THEN 'bad_utf8'
         WHEN g_name IS NULL OR g_name = '' THEN 'no_match'
         WHEN p_ts IS NULL THEN 'bad_time'
         WHEN p_value IS NULL THEN 'bad_number' END AS reason
  FROM parsed
),
readings AS (
  SELECT site, topic, g_name AS name, p_ts AS ts, p_value AS value, "partition", seq
  FROM checked WHERE reason IS NULL
),
scanned AS (
  SELECT *,
    max(ts) OVER (PARTITION BY site, topic ORDER BY seq, "partition"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw,
    lag(value) OVER (PARTITION BY site, topic ORDER BY seq, "partition") AS prev_value,
    date_trunc('day', ts) AS day
  FROM readings
),
tagged AS (
  SELECT *,
    CASE WHEN hw IS NULL OR hw < day + INTERVAL 1 DAY THEN 'on_time'
         WHEN hw < day + INTERVAL 4 DAY THEN 'late_ok'
         ELSE 'too_late' END AS lateness
  FROM scanned
),
horizon AS (
  SELECT site, topic, max(ts) AS horizon FROM readings GROUP BY site, topic
),
diffs AS (
  SELECT site, CASE topic WHEN 'totalenergy' THEN 'Ediff' ELSE 'Wdiff' END AS name, ts, "partition", seq,
         (value::DECIMAL(38,10) - coalesce(prev_value, 0)::DECIMAL(38,10))::DOUBLE AS value
  FROM scanned WHERE topic IN ('totalenergy', 'totalwater')
)
