SELECT vacantes.*, coalesce(links, 0) AS n_prestadores
FROM vacantes
LEFT JOIN (SELECT codigo_vacante, count(*) AS links FROM prestadores GROUP BY ALL)
    USING (codigo_vacante)
