WITH calendar AS (
    SELECT departamento, DATE '2026-03-01' - CAST(unnest(range(61)) AS INTEGER) AS fecha
    FROM (SELECT DISTINCT departamento FROM vacantes WHERE departamento IS NOT NULL)
)
SELECT calendar.departamento, fecha,
       count(*) FILTER (fecha_publicacion = fecha) AS total,
       count(*) FILTER (fecha_publicacion > fecha - 7) AS last_7_days,
       count(*) FILTER (fecha_publicacion <= fecha - 7) AS previous_7_days,
       last_7_days / nullif(previous_7_days, 0) AS growth
FROM calendar
LEFT JOIN vacantes ON vacantes.departamento = calendar.departamento
                  AND fecha_publicacion BETWEEN fecha - 13 AND fecha
GROUP BY calendar.departamento, fecha
