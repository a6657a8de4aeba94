-- uses: feed_winners, explode_providers
SELECT codigo_vacante, departamento, cantidad_vacantes, sector_economico, fecha_publicacion,
       provider_pos IS NOT NULL AS has_provider, nombre_prestador, url_detalle_vacante
FROM feed_winners
LEFT JOIN explode_providers USING (run, page, pos, codigo_vacante)
