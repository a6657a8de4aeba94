WITH versions AS (
    SELECT codigo_vacante, update_id, CAST(timezone('UTC', seen_at) AS DATE) AS seen,
           cantidad_vacantes, teletrabajo, discapacidad
    FROM posting_updates
    UNION ALL
    SELECT codigo_vacante, NULL, DATE '-infinity', cantidad_vacantes, teletrabajo, discapacidad
    FROM vacantes
), states AS (
    SELECT *
    FROM (SELECT DISTINCT seen AS fecha FROM versions WHERE update_id IS NOT NULL)
    JOIN versions ON seen <= fecha
    QUALIFY row_number() OVER (
        PARTITION BY fecha, codigo_vacante ORDER BY update_id DESC NULLS LAST
    ) = 1
)
SELECT fecha, count(*) AS total_vacantes, CAST(sum(cantidad_vacantes) AS BIGINT) AS total_plazas,
       count(*) FILTER (teletrabajo = 1) AS con_teletrabajo,
       count(*) FILTER (discapacidad = 1) AS para_discapacidad
FROM states
GROUP BY fecha
