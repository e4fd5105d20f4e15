-- The ten keys with the most distinct messages; ties by key bytes.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM messages),
total AS (SELECT count(*) AS n FROM d),
k AS (
  SELECT key, count(*) AS messages, count(DISTINCT "partition") AS partitions
  FROM d WHERE key IS NOT NULL GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank,
       key, messages, partitions, messages / (SELECT n FROM total) AS share
FROM k ORDER BY messages DESC, key LIMIT 10
