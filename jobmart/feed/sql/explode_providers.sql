-- uses: converted_records
WITH entries AS (
    SELECT run, page, pos, codigo_vacante, first_broken,
           generate_subscripts(providers, 1) AS place, unnest(providers) AS provider
    FROM converted_records
    WHERE status IN ('ok', 'partial')
)
SELECT run, page, pos, CAST(place - 1 AS INTEGER) AS provider_pos, codigo_vacante,
       provider ->> 'NOMBRE_PRESTADOR' AS nombre_prestador,
       provider ->> 'URL_DETALLE_VACANTE' AS url_detalle_vacante
FROM entries
WHERE first_broken IS NULL OR place < first_broken
