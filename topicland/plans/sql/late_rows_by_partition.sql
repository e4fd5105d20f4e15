-- Rows more than 20 s behind the running maximum of earlier offsets, per partition.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
r AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max
  FROM d
),
l AS (
  SELECT *, running_max IS NOT NULL AND epoch_us(running_max) - epoch_us("timestamp") > 20000000 AS late,
         CAST(floor((epoch_us(running_max) - epoch_us("timestamp")) / 1000) AS BIGINT) AS shortfall
  FROM r
)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE late) AS late_rows,
       greatest(max(shortfall), 0) AS max_lateness_ms
FROM l GROUP BY topic, "partition"
