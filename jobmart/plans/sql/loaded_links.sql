-- uses: feed_winners, explode_providers
SELECT * FROM prestadores ANTI JOIN feed_winners USING (codigo_vacante)
UNION ALL
SELECT codigo_vacante, nombre_prestador, url_detalle_vacante
FROM explode_providers SEMI JOIN feed_winners USING (run, page, pos)
