-- uses: loaded_postings, loaded_links
SELECT loaded_postings.*, coalesce(links, 0) AS n_prestadores
FROM loaded_postings
LEFT JOIN (SELECT codigo_vacante, count(*) AS links FROM loaded_links GROUP BY ALL)
    USING (codigo_vacante)
