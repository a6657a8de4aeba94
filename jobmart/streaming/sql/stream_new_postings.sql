SELECT codigo_vacante, update_id, seen_at, titulo_vacante, departamento, municipio,
       cantidad_vacantes
FROM posting_updates
ANTI JOIN vacantes USING (codigo_vacante)
QUALIFY row_number() OVER (PARTITION BY codigo_vacante ORDER BY update_id) = 1
