-- uses: converted_records
SELECT run, page, pos, teletrabajo, discapacidad, hidrocarburos, plaza_practica,
       cantidad_vacantes, meses_experiencia_cargo, bad_number IS NOT TRUE AS valid
FROM converted_records
WHERE is_object
