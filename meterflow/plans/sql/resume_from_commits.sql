, recs AS (SELECT DISTINCT topic, "partition", "offset" FROM sensor_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL),
grid AS (SELECT g.group_id, e.topic, e."partition", e.end_offset FROM (SELECT DISTINCT group_id FROM consumer_offsets) g, ends e),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
           FROM consumer_offsets GROUP BY ALL)
SELECT g.group_id, g.topic, g."partition", l.committed_offset, g.end_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = g.topic AND r."partition" = g."partition"
          AND (l.committed_offset IS NULL OR r."offset" >= l.committed_offset)) AS pending
FROM grid g LEFT JOIN latest l USING (group_id, topic, "partition")
