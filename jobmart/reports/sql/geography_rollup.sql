SELECT CASE grouping(departamento, municipio)
           WHEN 0 THEN 'town' WHEN 1 THEN 'department' ELSE 'country' END AS level,
       departamento, municipio, count(*) AS total,
       CAST(sum(cantidad_vacantes) AS BIGINT) AS plazas,
       count(*) FILTER (teletrabajo = 1) AS con_teletrabajo,
       count(*) FILTER (discapacidad = 1) AS para_discapacidad
FROM vacantes
GROUP BY ROLLUP (departamento, municipio)
