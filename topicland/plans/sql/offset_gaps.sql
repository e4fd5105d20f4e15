-- Holes between consecutive present offsets of each partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
p AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prior
  FROM o
)
SELECT topic, "partition", prior + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prior - 1 AS missing
FROM p
WHERE "offset" - prior > 1
