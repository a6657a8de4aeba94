-- uses: updated_links
WITH earlier AS (
    SELECT DISTINCT nombre_prestador, codigo_vacante, true AS was
    FROM prestadores SEMI JOIN posting_updates USING (codigo_vacante)
), later AS (
    SELECT DISTINCT nombre_prestador, codigo_vacante, true AS will_be FROM updated_links
)
SELECT nombre_prestador, count(*) FILTER (was IS NULL) AS gained,
       count(*) FILTER (will_be IS NULL) AS lost, count(*) FILTER (was AND will_be) AS kept
FROM earlier
FULL JOIN later USING (nombre_prestador, codigo_vacante)
WHERE nombre_prestador IS NOT NULL
GROUP BY nombre_prestador
