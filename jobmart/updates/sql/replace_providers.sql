-- uses: updated_links
SELECT * FROM prestadores ANTI JOIN posting_updates USING (codigo_vacante)
UNION ALL
SELECT * FROM updated_links
