-- How far each group's latest committed position trails the end of each partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY topic, "partition"),
latest AS (
  SELECT group_id, topic, "partition", committed_offset
  FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM committed_offsets
  ) WHERE rn = 1
),
pos AS (
  SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.end_offset,
         (l.committed_offset = -1 OR l.committed_offset > e.end_offset) AS reset
  FROM latest l JOIN ends e USING (topic, "partition")
)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, p.end_offset,
       (SELECT count(*) FROM o WHERE o.topic = p.topic AND o."partition" = p."partition"
          AND (p.reset OR o."offset" >= p.committed_offset)) AS lag,
       p.reset
FROM pos p
