SELECT CAST(sum(discapacidad) AS BIGINT) AS vacantes_discapacidad,
       CAST(sum(teletrabajo) AS BIGINT) AS vacantes_teletrabajo,
       CAST(sum(hidrocarburos) AS BIGINT) AS vacantes_hidrocarburos,
       CAST(sum(plaza_practica) AS BIGINT) AS plazas_practica,
       count(*) AS total
FROM vacantes
