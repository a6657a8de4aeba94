-- uses: raw_fields
WITH categorical AS (
    SELECT unnest(['NIVEL_ESTUDIOS', 'TIPO_CONTRATO', 'DEPARTAMENTO', 'SECTOR_ECONOMICO',
                   'TELETRABAJO', 'DISCAPACIDAD', 'RANGO_SALARIAL', 'HIDROCARBUROS']) AS field
)
SELECT field, value, count(value) OVER (PARTITION BY field) AS n_distinct
FROM categorical
LEFT JOIN (SELECT DISTINCT field, text AS value FROM raw_fields WHERE NOT falsy) USING (field)
ORDER BY field, value
