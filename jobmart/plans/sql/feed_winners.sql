-- uses: project_postings
SELECT *
FROM project_postings
QUALIFY row_number() OVER (PARTITION BY codigo_vacante ORDER BY run DESC, page DESC, pos DESC) = 1
