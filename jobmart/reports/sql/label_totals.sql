-- The postings under each non-null value of each label column.
SELECT dimension, label, count(*) AS total,
       count(*) FILTER (teletrabajo = 1) AS remote,
       count(*) FILTER (discapacidad = 1) AS for_disabled
FROM vacantes UNPIVOT (label FOR dimension IN (
    departamento, rango_salarial, nivel_estudios, tipo_contrato, sector_economico
))
GROUP BY dimension, label
