SELECT departamento, fecha, count(*) AS open_postings,
       CAST(sum(coalesce(cantidad_vacantes, 0)) AS BIGINT) AS open_plazas
FROM (SELECT DATE '2026-03-01' - CAST(unnest(range(365)) AS INTEGER) AS fecha)
JOIN vacantes ON fecha BETWEEN fecha_publicacion AND coalesce(fecha_vencimiento, DATE 'infinity')
GROUP BY departamento, fecha
