-- uses: project_postings
-- Each value of each crawl's last version of a posting, as text.
SELECT *
FROM (
    SELECT run, codigo_vacante, CAST(COLUMNS(* EXCLUDE (run, page, pos, codigo_vacante)) AS VARCHAR)
    FROM project_postings
    QUALIFY row_number() OVER (PARTITION BY run, codigo_vacante ORDER BY page DESC, pos DESC) = 1
) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (run, codigo_vacante))))
