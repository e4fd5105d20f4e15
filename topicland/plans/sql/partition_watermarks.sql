-- Event-time progress per partition at the end of the input.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
e AS (
  SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
         max("timestamp") AS max_event_time, max("timestamp") - INTERVAL 20 SECOND AS watermark
  FROM d GROUP BY topic, "partition"
)
SELECT e.*, (SELECT count(*) FROM d WHERE d.topic = e.topic AND d."partition" = e."partition"
             AND d."timestamp" < e.watermark) AS behind
FROM e
