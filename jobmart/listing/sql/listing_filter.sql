-- uses: listed_postings
SELECT *
FROM listed_postings
WHERE departamento = 'Altamirá' AND tipo_contrato = 'Plazo indefinido'
