SELECT CAST(timezone('UTC', seen_at) AS DATE) AS fecha, departamento,
       count(DISTINCT update_id) AS updates, count(DISTINCT codigo_vacante) AS postings,
       max(seen_at) AS last_seen
FROM posting_updates
GROUP BY ALL
