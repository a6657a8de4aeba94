WITH findings (codigo_vacante, problem, n) AS (
    SELECT codigo_vacante, 'orphan_provider', count(*)
    FROM prestadores ANTI JOIN vacantes USING (codigo_vacante) GROUP BY codigo_vacante
    UNION ALL
    SELECT codigo_vacante, 'unnamed_provider', count(*) - count(nombre_prestador)
    FROM prestadores GROUP BY codigo_vacante
    UNION ALL
    SELECT codigo_vacante, 'repeated_provider',
           count(nombre_prestador) - count(DISTINCT nombre_prestador)
    FROM prestadores GROUP BY codigo_vacante
    UNION ALL
    SELECT codigo_vacante, 'no_provider', 1
    FROM vacantes ANTI JOIN prestadores USING (codigo_vacante)
    UNION ALL
    SELECT codigo_vacante, 'flag_out_of_range',
           len([flag FOR flag IN [teletrabajo, discapacidad, hidrocarburos, plaza_practica]
                IF flag NOT IN (0, 1)])
    FROM vacantes
    UNION ALL
    SELECT codigo_vacante, 'negative_experience', 1 FROM vacantes WHERE meses_experiencia_cargo < 0
    UNION ALL
    SELECT codigo_vacante, 'expires_before_publication', 1
    FROM vacantes WHERE fecha_vencimiento < fecha_publicacion
)
SELECT * FROM findings WHERE n > 0
