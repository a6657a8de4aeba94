SELECT count(*) AS total_vacantes, CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(*) FILTER (teletrabajo = 1) AS con_teletrabajo,
       count(*) FILTER (discapacidad = 1) AS para_discapacidad
FROM vacantes
