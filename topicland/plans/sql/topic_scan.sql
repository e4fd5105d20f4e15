-- The topic as stored, one row per coordinates (copies are equal in every column).
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM messages
