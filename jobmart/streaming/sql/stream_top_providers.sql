-- uses: upsert_postings, replace_providers
SELECT nombre_prestador, count(*) AS total_vacantes,
       CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(DISTINCT departamento) AS departamentos_cubiertos
FROM (SELECT DISTINCT nombre_prestador, codigo_vacante FROM replace_providers)
JOIN upsert_postings USING (codigo_vacante)
WHERE nombre_prestador IS NOT NULL
GROUP BY ALL
ORDER BY total_vacantes DESC, nombre_prestador
LIMIT 15
