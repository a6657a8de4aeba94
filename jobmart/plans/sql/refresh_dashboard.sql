-- uses: loaded_postings, loaded_links, provider_pairs
WITH earlier AS (
    SELECT nombre_prestador, count(*) AS postings
    FROM provider_pairs JOIN vacantes USING (codigo_vacante)
    GROUP BY nombre_prestador
)
SELECT nombre_prestador, count(*) AS total_vacantes,
       CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(DISTINCT departamento) AS departamentos_cubiertos,
       coalesce(max(earlier.postings), 0) AS vacantes_antes
FROM (SELECT DISTINCT nombre_prestador, codigo_vacante FROM loaded_links)
JOIN loaded_postings USING (codigo_vacante)
LEFT JOIN earlier USING (nombre_prestador)
WHERE nombre_prestador IS NOT NULL
GROUP BY nombre_prestador
ORDER BY total_vacantes DESC, nombre_prestador
LIMIT 15
