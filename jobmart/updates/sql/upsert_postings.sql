-- uses: last_updates
SELECT *, 'kept' AS action FROM vacantes ANTI JOIN last_updates USING (codigo_vacante)
UNION ALL
SELECT * EXCLUDE (update_id, seen_at, detalles_prestador), TIMESTAMPTZ '2026-05-13 00:00:00+00',
       CASE WHEN codigo_vacante IN (SELECT codigo_vacante FROM vacantes)
            THEN 'updated' ELSE 'inserted' END
FROM last_updates
