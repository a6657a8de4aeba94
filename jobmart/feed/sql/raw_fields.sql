-- uses: raw_records
-- One row per field of each record that is an object.
WITH entries AS (
    SELECT run, page, pos, unnest(json_keys(record)) AS field,
           coalesce(unnest(json_extract(record, '$.*')), JSON 'null') AS value
    FROM raw_records
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT *, value ->> '$' AS text,
           CASE json_type(value)
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'BIGINT' THEN 'number'
               WHEN 'UBIGINT' THEN 'number'
               WHEN 'DOUBLE' THEN 'number'
               ELSE lower(json_type(value))
           END AS json_type
    FROM entries
)
SELECT *,
       CASE json_type
           WHEN 'null' THEN true
           WHEN 'string' THEN text = ''
           WHEN 'number' THEN TRY_CAST(text AS DOUBLE) = 0
           ELSE text IN ('false', '[]', '{}')
       END AS falsy
FROM typed
