-- The raw topic, one row per coordinates, with the UTC date of the message time.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM messages
