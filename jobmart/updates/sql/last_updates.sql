SELECT *
FROM posting_updates
QUALIFY row_number() OVER (PARTITION BY codigo_vacante ORDER BY update_id DESC) = 1
