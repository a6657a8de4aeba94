SELECT codigo_vacante, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT update_id) AS sightings
FROM posting_updates
GROUP BY codigo_vacante
HAVING last_seen < (SELECT max(seen_at) FROM posting_updates) - INTERVAL 336 HOURS
