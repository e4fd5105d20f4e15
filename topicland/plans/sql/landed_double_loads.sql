-- Landed rows repeated under equal values.
SELECT name, planet, galaxy, count(*) AS rows, count(DISTINCT flinked_at) AS loads,
       min(flinked_at) AS first_at, max(flinked_at) AS last_at
FROM landed_rows
GROUP BY name, planet, galaxy
HAVING count(*) > 1
