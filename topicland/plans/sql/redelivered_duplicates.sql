-- Coordinates fetched more than once, with the number of copies.
SELECT topic, "partition", "offset", count(*) AS copies
FROM messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
