-- Rows landed per UTC day of load.
SELECT DATE '1970-01-01' + CAST(floor(flinked_at / 86400000) AS INTEGER) AS day,
       count(*) AS rows, count(DISTINCT name) AS names, count(*) FILTER (WHERE galaxy IS NULL) AS no_galaxy
FROM landed_rows
GROUP BY 1
