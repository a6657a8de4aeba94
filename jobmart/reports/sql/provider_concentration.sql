-- uses: provider_pairs
WITH shares AS (
    SELECT departamento, nombre_prestador, count(*) AS n,
           n / sum(n) OVER (PARTITION BY departamento) AS part
    FROM provider_pairs
    JOIN vacantes USING (codigo_vacante)
    WHERE departamento IS NOT NULL
    GROUP BY departamento, nombre_prestador
)
SELECT departamento, CAST(sum(n) AS BIGINT) AS links, count(*) AS providers,
       first(nombre_prestador ORDER BY n DESC, nombre_prestador) AS top_provider,
       max(part) AS top_share, sum(part * part) AS concentration
FROM shares
GROUP BY departamento
