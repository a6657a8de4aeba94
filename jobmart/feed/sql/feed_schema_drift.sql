-- uses: raw_records, raw_fields
WITH sent AS (
    SELECT run, field, json_type, count(*) AS records FROM raw_fields GROUP BY ALL
), sizes AS (
    SELECT run, count(*) AS objects FROM raw_records WHERE json_type(record) = 'OBJECT' GROUP BY run
)
SELECT sent.*, records / objects AS share,
       run = min(run) OVER (PARTITION BY field, json_type) AS is_new,
       field IN ('CODIGO_VACANTE', 'TITULO_VACANTE', 'DESCRIPCION_VACANTE', 'NIVEL_ESTUDIOS',
                 'RANGO_SALARIAL', 'DEPARTAMENTO', 'MUNICIPIO', 'TIPO_CONTRATO',
                 'CANTIDAD_VACANTES', 'CARGO', 'SECTOR_ECONOMICO', 'TELETRABAJO', 'DISCAPACIDAD',
                 'HIDROCARBUROS', 'PLAZA_PRACTICA', 'MESES_EXPERIENCIA_CARGO', 'FECHA_VENCIMIENTO',
                 'FECHA_PUBLICACION', 'DETALLES_PRESTADOR') AS is_loaded
FROM sent
JOIN sizes USING (run)
