SELECT codigo_vacante, departamento,
       row_number() OVER (ORDER BY fecha_publicacion DESC NULLS LAST, codigo_vacante) AS position,
       (position + 19) // 20 AS page,
       CASE WHEN departamento <> '' THEN row_number() OVER (
           PARTITION BY departamento ORDER BY fecha_publicacion DESC NULLS LAST, codigo_vacante
       ) END AS department_position,
       (department_position + 19) // 20 AS department_page
FROM vacantes
