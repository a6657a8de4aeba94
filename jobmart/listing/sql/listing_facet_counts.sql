SELECT departamento, nivel_estudios, tipo_contrato, rango_salarial, count(*) AS total
FROM vacantes
GROUP BY CUBE (departamento, nivel_estudios, tipo_contrato, rango_salarial)
HAVING total > 0
   AND (grouping(departamento) = 1 OR departamento <> '')
   AND (grouping(nivel_estudios) = 1 OR nivel_estudios <> '')
   AND (grouping(tipo_contrato) = 1 OR tipo_contrato <> '')
   AND (grouping(rango_salarial) = 1 OR rango_salarial <> '')
