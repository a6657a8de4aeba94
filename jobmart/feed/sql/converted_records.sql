-- uses: raw_records, raw_fields
-- Each record with its converted values and its status.
WITH conversions AS (
    SELECT *,
           field IN ('TELETRABAJO', 'DISCAPACIDAD', 'HIDROCARBUROS', 'PLAZA_PRACTICA') AS is_flag,
           field IN ('CANTIDAD_VACANTES', 'MESES_EXPERIENCIA_CARGO') AS is_measure,
           field IN ('CODIGO_VACANTE', 'TITULO_VACANTE', 'DESCRIPCION_VACANTE', 'NIVEL_ESTUDIOS',
                     'RANGO_SALARIAL', 'DEPARTAMENTO', 'MUNICIPIO', 'TIPO_CONTRATO',
                     'CARGO') AS is_text,
           CASE
               WHEN is_flag AND falsy THEN 0
               WHEN json_type = 'boolean' THEN CAST(text = 'true' AS INTEGER)
               WHEN json_type = 'number' THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INTEGER)
               WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(text AS INTEGER)
               -- Each run of decimal digits in Unicode starts at a code point ending in 0 or 6,
               -- but for the five mathematical ones, which follow each other from 120782.
               WHEN is_flag AND regexp_full_match(
                   text, '[\pZ\t-\r\x85]*[+-]?\p{Nd}+(_\p{Nd}+)*[\pZ\t-\r\x85]*'
               ) THEN TRY_CAST(regexp_extract(text, '-') || array_to_string([
                   CASE WHEN unicode(d) BETWEEN 120782 AND 120831 THEN (unicode(d) - 120782) % 10
                        WHEN regexp_matches(chr(unicode(d) // 16 * 16), '\p{Nd}')
                            THEN unicode(d) % 16
                        ELSE unicode(d) % 16 - 6 END
                   FOR d IN regexp_extract_all(text, '\p{Nd}')
               ], '') AS INTEGER)
           END AS number,
           CASE WHEN regexp_full_match(left(text, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     AND left(text, 4) <> '0000'
                THEN TRY_CAST(left(text, 10) AS DATE) END AS day
    FROM raw_fields
), pivoted AS (
    SELECT run, page, pos,
           max(text) FILTER (field = 'CODIGO_VACANTE' AND NOT falsy) AS codigo_vacante,
           max(json_type) FILTER (field = 'CODIGO_VACANTE') AS code_type,
           max(text) FILTER (field = 'TITULO_VACANTE') AS titulo_vacante,
           max(text) FILTER (field = 'DESCRIPCION_VACANTE') AS descripcion_vacante,
           max(text) FILTER (field = 'NIVEL_ESTUDIOS') AS nivel_estudios,
           max(text) FILTER (field = 'RANGO_SALARIAL') AS rango_salarial,
           max(text) FILTER (field = 'DEPARTAMENTO') AS departamento,
           max(text) FILTER (field = 'MUNICIPIO') AS municipio,
           max(text) FILTER (field = 'TIPO_CONTRATO') AS tipo_contrato,
           max(number) FILTER (field = 'CANTIDAD_VACANTES') AS cantidad_vacantes,
           max(text) FILTER (field = 'CARGO') AS cargo,
           max(text) FILTER (field = 'SECTOR_ECONOMICO' AND json_type = 'string') AS raw_sector,
           list(number) FILTER (field = 'TELETRABAJO') AS teletrabajo,
           list(number) FILTER (field = 'DISCAPACIDAD') AS discapacidad,
           list(number) FILTER (field = 'HIDROCARBUROS') AS hidrocarburos,
           list(number) FILTER (field = 'PLAZA_PRACTICA') AS plaza_practica,
           max(number) FILTER (field = 'MESES_EXPERIENCIA_CARGO') AS meses_experiencia_cargo,
           max(day) FILTER (field = 'FECHA_VENCIMIENTO') AS fecha_vencimiento,
           max(day) FILTER (field = 'FECHA_PUBLICACION') AS fecha_publicacion,
           max(value) FILTER (field = 'DETALLES_PRESTADOR') AS provider_list,
           bool_or((is_flag OR is_measure) AND json_type <> 'null' AND number IS NULL)
               AS bad_number,
           bool_or(is_text AND json_type IN ('array', 'object')
                   OR field = 'SECTOR_ECONOMICO' AND NOT falsy AND json_type <> 'string')
               AS bad_text
    FROM conversions
    GROUP BY run, page, pos
)
SELECT * REPLACE (coalesce(teletrabajo, [0])[1] AS teletrabajo,
                  coalesce(discapacidad, [0])[1] AS discapacidad,
                  coalesce(hidrocarburos, [0])[1] AS hidrocarburos,
                  coalesce(plaza_practica, [0])[1] AS plaza_practica),
       json_type(record) = 'OBJECT' AS is_object,
       regexp_replace(
           replace(replace(replace(replace(replace(replace(nullif(raw_sector, ''),
               'Ã³', 'ó'), 'Ã' || chr(173), 'í'), 'Ã©', 'é'), 'Ãº', 'ú'), 'Ã¡', 'á'), 'Ã', 'Í'),
           '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'
       ) AS sector_economico,
       json_extract(provider_list, '$[*]') AS providers,
       list_position([json_type(entry) IS DISTINCT FROM 'OBJECT' FOR entry IN providers],
                     true) AS first_broken,
       CASE
           WHEN NOT is_object THEN 'rejected'
           WHEN codigo_vacante IS NULL THEN 'skipped'
           WHEN bad_number OR bad_text THEN 'rejected'
           WHEN CAST(provider_list AS VARCHAR) IN ('""', '{}') THEN 'ok'
           WHEN json_type(provider_list) <> 'ARRAY' OR first_broken IS NOT NULL THEN 'partial'
           ELSE 'ok'
       END AS status
FROM raw_records
LEFT JOIN pivoted USING (run, page, pos)
