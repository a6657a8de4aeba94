-- uses: geography_rollup
SELECT lower(strip_accents(municipio)) AS municipio,
       lower(strip_accents(departamento)) AS departamento,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(plazas) AS BIGINT) AS plazas,
       count(*) AS spellings
FROM geography_rollup
WHERE level = 'town' AND municipio IS NOT NULL
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2 NULLS FIRST
LIMIT 30
