-- uses: provider_pairs
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY nombre_prestador) AS postings FROM provider_pairs
)
SELECT a.nombre_prestador AS provider_a, b.nombre_prestador AS provider_b, count(*) AS shared,
       a.postings AS postings_a, b.postings AS postings_b,
       count(*) / (a.postings + b.postings - count(*)) AS jaccard
FROM sized AS a
JOIN sized AS b ON a.codigo_vacante = b.codigo_vacante AND a.nombre_prestador < b.nombre_prestador
GROUP BY a.nombre_prestador, b.nombre_prestador, a.postings, b.postings
