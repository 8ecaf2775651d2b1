, c AS (SELECT DISTINCT * FROM consumer_offsets),
w AS (SELECT *, max(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c),
e AS (SELECT topic, "partition", max("offset") + 1 AS e FROM sensor_messages GROUP BY ALL),
k AS (SELECT w.*, CASE WHEN prev IS NOT NULL AND committed_offset < prev THEN 'backwards'
                       WHEN e.e IS NULL OR committed_offset > e.e THEN 'past_end' END AS kind
      FROM w LEFT JOIN e USING (topic, "partition"))
SELECT group_id, topic, "partition", committed_offset, committed_at, kind FROM k WHERE kind IS NOT NULL
