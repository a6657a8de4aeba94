-- The columns that the listing shows.
SELECT codigo_vacante, titulo_vacante, cargo, departamento, municipio, rango_salarial,
       tipo_contrato, nivel_estudios, cantidad_vacantes, fecha_publicacion, fecha_vencimiento
FROM vacantes
