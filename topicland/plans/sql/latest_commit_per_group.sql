-- Latest commit per group and partition; identical rows count once.
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at, metadata FROM committed_offsets),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY group_id, topic, "partition"
           ORDER BY committed_at DESC, committed_offset DESC, metadata IS NULL, metadata) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM d
)
SELECT group_id, topic, "partition", committed_offset, committed_at, metadata, commits
FROM r WHERE rn = 1
