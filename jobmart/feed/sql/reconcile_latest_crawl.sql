-- uses: project_postings
WITH crawl AS (
    SELECT * EXCLUDE (run, page, pos)
    FROM project_postings
    WHERE run = (SELECT max(run) FROM feed_pages)
    QUALIFY row_number() OVER (PARTITION BY codigo_vacante ORDER BY page DESC, pos DESC) = 1
), kept AS (
    SELECT * EXCLUDE (fecha_carga) FROM vacantes
), last_runs AS (
    SELECT codigo_vacante, max(run) AS last_run FROM project_postings GROUP BY codigo_vacante
)
SELECT codigo_vacante,
       CASE WHEN kept.codigo_vacante IS NULL THEN 'new'
            WHEN crawl.codigo_vacante IS NULL THEN 'not_in_crawl'
            WHEN crawl IS NOT DISTINCT FROM kept THEN 'same'
            ELSE 'changed' END AS state,
       last_run
FROM crawl
FULL JOIN kept USING (codigo_vacante)
LEFT JOIN last_runs USING (codigo_vacante)
