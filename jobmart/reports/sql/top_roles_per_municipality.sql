SELECT departamento, municipio,
       CAST(row_number() OVER (PARTITION BY departamento, municipio ORDER BY count(*) DESC, cargo)
            AS INTEGER) AS position,
       cargo, count(*) AS total, CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas
FROM vacantes
WHERE municipio IS NOT NULL AND cargo IS NOT NULL
GROUP BY departamento, municipio, cargo
QUALIFY position <= 5
