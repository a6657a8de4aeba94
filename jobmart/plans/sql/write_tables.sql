-- uses: upsert_postings, replace_providers
SELECT upsert_postings.* EXCLUDE (action), coalesce(links, 0) AS n_prestadores
FROM upsert_postings
LEFT JOIN (SELECT codigo_vacante, count(*) AS links FROM replace_providers GROUP BY ALL)
    USING (codigo_vacante)
