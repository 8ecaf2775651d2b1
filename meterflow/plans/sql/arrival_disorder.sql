SELECT site, topic, count(*) AS n,
       count(*) FILTER (WHERE hw IS NOT NULL AND ts < hw) AS n_behind,
       max(CASE WHEN hw IS NOT NULL AND ts < hw THEN floor(epoch(hw - ts) / 60)::BIGINT END) AS max_behind_minutes
FROM tagged GROUP BY site, topic
