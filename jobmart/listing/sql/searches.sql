-- The distinct combinations of filters in the requests, with the requests that made each.
SELECT nullif(departamento, '') AS department, nullif(nivel_estudios, '') AS education,
       nullif(tipo_contrato, '') AS terms, nullif(rango_salarial, '') AS salary,
       min(request_id) AS search_id, list(request_id) AS request_ids
FROM listing_requests
GROUP BY ALL
