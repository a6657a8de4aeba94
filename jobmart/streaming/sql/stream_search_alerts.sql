-- uses: searches
SELECT department AS departamento, education AS nivel_estudios, terms AS tipo_contrato,
       salary AS rango_salarial, count(DISTINCT codigo_vacante) AS postings,
       max(seen_at) AS last_seen
FROM (SELECT * FROM posting_updates ANTI JOIN vacantes USING (codigo_vacante)) AS fresh
JOIN searches ON (department IS NULL OR department = fresh.departamento)
             AND (education IS NULL OR education = fresh.nivel_estudios)
             AND (terms IS NULL OR terms = fresh.tipo_contrato)
             AND (salary IS NULL OR salary = fresh.rango_salarial)
WHERE coalesce(department, education, terms, salary) IS NOT NULL
GROUP BY department, education, terms, salary
