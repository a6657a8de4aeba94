-- uses: searches
WITH ranked AS (
    SELECT search_id, codigo_vacante,
           row_number() OVER (
               PARTITION BY search_id ORDER BY fecha_publicacion DESC NULLS LAST, codigo_vacante
           ) AS place
    FROM searches
    JOIN vacantes ON (department IS NULL OR department = departamento)
                 AND (education IS NULL OR education = nivel_estudios)
                 AND (terms IS NULL OR terms = tipo_contrato)
                 AND (salary IS NULL OR salary = rango_salarial)
), requests AS (
    SELECT request_id, search_id, coalesce(matches, 0) AS found, coalesce(page_limit, 20) AS size,
           (CAST(coalesce(page, 1) AS BIGINT) - 1) * size AS skipped,
           coalesce(page, 1) >= 1 AND size BETWEEN 0 AND 100 AS valid
    FROM listing_requests
    JOIN (SELECT search_id, unnest(request_ids) AS request_id FROM searches) USING (request_id)
    LEFT JOIN (SELECT search_id, count(*) AS matches FROM ranked GROUP BY ALL) USING (search_id)
)
SELECT request_id, CAST(coalesce(place - skipped, 0) AS INTEGER) AS position, valid,
       CASE WHEN valid THEN found END AS total, codigo_vacante
FROM requests
LEFT JOIN ranked ON ranked.search_id = CASE WHEN valid THEN requests.search_id END
                AND place > skipped AND place <= skipped + size
