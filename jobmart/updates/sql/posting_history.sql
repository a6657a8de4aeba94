WITH contents AS (
    SELECT DISTINCT * EXCLUDE (detalles_prestador),
           struct_pack(*COLUMNS(* EXCLUDE (update_id, seen_at, detalles_prestador))) AS content
    FROM posting_updates
), starts AS (
    SELECT * EXCLUDE (content), row_number() OVER arrivals AS place,
           count(*) OVER (PARTITION BY codigo_vacante) AS places
    FROM contents
    WINDOW arrivals AS (PARTITION BY codigo_vacante ORDER BY update_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER arrivals
)
SELECT codigo_vacante, CAST(row_number() OVER versions AS INTEGER) AS version,
       update_id AS from_update_id, lead(update_id) OVER versions AS to_update_id, seen_at,
       coalesce(lead(place) OVER versions, places + 1) - place AS n_updates,
       * EXCLUDE (codigo_vacante, update_id, seen_at, place, places)
FROM starts
WINDOW versions AS (PARTITION BY codigo_vacante ORDER BY update_id)
