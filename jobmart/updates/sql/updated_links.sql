-- uses: last_updates
SELECT codigo_vacante, provider.nombre_prestador, provider.url_detalle_vacante
FROM (
    SELECT codigo_vacante, generate_subscripts(detalles_prestador, 1) AS place,
           unnest(detalles_prestador) AS provider
    FROM last_updates
)
QUALIFY NOT bool_or(provider IS NULL) OVER (PARTITION BY codigo_vacante ORDER BY place)
