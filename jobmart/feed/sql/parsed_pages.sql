-- Each page once, with its records as JSON values; elements is null if it is unreadable.
WITH documents AS (
    SELECT run, page, fetched_at, body, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT * FROM feed_pages)
), checked AS (
    SELECT *,
           coalesce(json_type(document) = 'OBJECT'
                    AND coalesce(json_type(document, '$.resultados'), 'ARRAY') = 'ARRAY',
                    false) AS readable
    FROM documents
)
SELECT run, page, fetched_at, body, readable,
       CASE WHEN readable THEN json_extract(document, '$.resultados[*]') END AS elements
FROM checked
