, w AS (
  SELECT site, day, "partition", seq, lateness,
         sum(CASE WHEN lateness IN ('on_time', 'late_ok') THEN value::DECIMAL(38,10) ELSE 0 END)
           OVER (PARTITION BY site, day ORDER BY seq, "partition" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM tagged WHERE topic = 'water'
)
SELECT site, 'W1' AS name, day, "partition", seq, run::DOUBLE AS value FROM w WHERE lateness = 'late_ok'
