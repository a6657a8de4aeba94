SELECT CASE WHEN fecha_vencimiento < DATE '2026-03-01' THEN 'archive' ELSE 'live' END AS place,
       codigo_vacante, teletrabajo IS NOT NULL AS has_posting, fecha_vencimiento,
       coalesce(links, 0) AS n_prestadores
FROM vacantes
FULL JOIN (SELECT codigo_vacante, count(*) AS links FROM prestadores GROUP BY ALL)
    USING (codigo_vacante)
