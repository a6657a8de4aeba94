WITH versions AS (
    SELECT NULL AS update_id, * EXCLUDE (fecha_carga) FROM vacantes
    UNION
    SELECT * EXCLUDE (seen_at, detalles_prestador) FROM posting_updates
    -- A lone row of nulls overwrites nothing, but gives every field a row when there are no others.
    UNION BY NAME
    SELECT NULL AS update_id
), cells AS (
    SELECT *
    FROM (
        SELECT update_id, CAST(COLUMNS(* EXCLUDE (update_id)) AS VARCHAR) FROM versions
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (update_id, codigo_vacante))))
), overwrites AS (
    SELECT *, lag(value) OVER arrivals AS earlier, row_number() OVER arrivals > 1 AS follows
    FROM cells
    WINDOW arrivals AS (PARTITION BY field, codigo_vacante ORDER BY update_id NULLS FIRST)
)
SELECT field,
       count(*) FILTER (earlier <> value) AS changed,
       count(*) FILTER (earlier IS NOT NULL AND value IS NULL) AS erased,
       count(*) FILTER (follows AND earlier IS NULL AND value IS NOT NULL) AS filled,
       count(DISTINCT codigo_vacante) FILTER (follows AND earlier IS DISTINCT FROM value)
           AS postings
FROM overwrites
GROUP BY field
