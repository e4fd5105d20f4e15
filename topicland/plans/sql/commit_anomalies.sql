-- Commits that cannot be resumed from as they stand.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY topic, "partition"),
d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM committed_offsets),
w AS (
  SELECT d.*, e.end_offset,
         max(CASE WHEN committed_offset <> -1 THEN committed_offset END) OVER (
           PARTITION BY group_id, d.topic, d."partition" ORDER BY committed_at, committed_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM d LEFT JOIN ends e ON d.topic = e.topic AND d."partition" = e."partition"
),
k AS (
  SELECT group_id, topic, "partition", committed_at, committed_offset,
         CASE WHEN committed_offset = -1 THEN 'none'
              WHEN end_offset IS NULL OR committed_offset > end_offset THEN 'beyond_end'
              WHEN committed_offset < best_before THEN 'backwards' END AS kind
  FROM w
)
SELECT * FROM k WHERE kind IS NOT NULL
