-- uses: converted_records
SELECT run, page, pos, codigo_vacante, titulo_vacante, descripcion_vacante, nivel_estudios,
       rango_salarial, departamento, municipio, tipo_contrato, cantidad_vacantes, cargo,
       sector_economico, teletrabajo, discapacidad, hidrocarburos, plaza_practica,
       meses_experiencia_cargo, fecha_vencimiento, fecha_publicacion
FROM converted_records
WHERE status IN ('ok', 'partial')
