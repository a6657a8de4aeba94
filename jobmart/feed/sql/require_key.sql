-- uses: raw_fields
SELECT run, page, pos, text AS codigo_vacante
FROM raw_fields
WHERE field = 'CODIGO_VACANTE' AND NOT falsy
