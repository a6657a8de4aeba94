-- uses: converted_records
SELECT run, page, pos, fecha_publicacion, fecha_vencimiento
FROM converted_records
WHERE is_object
