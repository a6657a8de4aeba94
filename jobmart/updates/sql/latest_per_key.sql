-- uses: last_updates
SELECT codigo_vacante, last_updates.* EXCLUDE (codigo_vacante, detalles_prestador), n_updates
FROM last_updates
JOIN (
    SELECT codigo_vacante, count(DISTINCT update_id) AS n_updates FROM posting_updates GROUP BY ALL
) USING (codigo_vacante)
