SELECT DISTINCT nombre_prestador, codigo_vacante
FROM prestadores
WHERE nombre_prestador IS NOT NULL
