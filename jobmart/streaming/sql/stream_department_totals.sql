-- uses: upsert_postings
SELECT departamento, count(*) AS total, CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas
FROM upsert_postings
WHERE departamento IS NOT NULL
GROUP BY ALL
