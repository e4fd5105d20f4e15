-- Messages equal in key and value to the message at the nearest smaller offset.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM messages),
p AS (
  SELECT *, lag("offset") OVER w AS prior_offset, lag(key) OVER w AS prior_key,
         lag(value) OVER w AS prior_value, lag("timestamp") OVER w AS prior_ts
  FROM d WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", prior_offset,
       CAST(floor((epoch_us("timestamp") - epoch_us(prior_ts)) / 1000) AS BIGINT) AS delay_ms
FROM p
WHERE prior_offset IS NOT NULL AND key IS NOT DISTINCT FROM prior_key AND value IS NOT DISTINCT FROM prior_value
