, named AS (
  SELECT *, CASE WHEN topic IN ('water', 'motion', 'totalenergy', 'totalwater') THEN topic
    WHEN topic || g_name IN ('electricalMiAC1', 'electricalMiAC2', 'hvacHVAC1', 'hvacHVAC2', 'thermoTH1', 'thermoTH2') THEN g_name END AS s
  FROM checked
), fate AS (
  SELECT raw_topic, "partition", CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN s IS NULL THEN 'unarchived'
    WHEN row_number() OVER (PARTITION BY reason, site, s, p_ts ORDER BY seq DESC, "partition" DESC) = 1 THEN 'stored' ELSE 'overwritten' END AS f
  FROM named
), counts AS (
  SELECT raw_topic AS topic, "partition", count(*) AS records, count(*) FILTER (WHERE f = 'rejected') AS rejected,
    count(*) FILTER (WHERE f = 'unarchived') AS unarchived, count(*) FILTER (WHERE f = 'overwritten') AS overwritten, count(*) FILTER (WHERE f = 'stored') AS stored
  FROM fate GROUP BY ALL
), delivered AS (SELECT topic, "partition", count(*) AS delivered FROM sensor_messages GROUP BY ALL)
SELECT topic, "partition", delivered, delivered - records AS repeated, rejected, unarchived, overwritten, stored
FROM delivered JOIN counts USING (topic, "partition")
