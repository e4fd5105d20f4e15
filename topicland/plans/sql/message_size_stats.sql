-- Message size per partition over distinct messages with a value.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS size FROM messages WHERE value IS NOT NULL)
SELECT topic, "partition", count(*) AS messages, min(size) AS min_bytes, max(size) AS max_bytes,
       sum(size) AS total_bytes, sum(size) / count(*) AS mean_bytes
FROM d GROUP BY topic, "partition"
