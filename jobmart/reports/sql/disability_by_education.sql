-- uses: label_totals
SELECT label AS nivel_estudios, for_disabled AS total
FROM label_totals
WHERE dimension = 'nivel_estudios' AND for_disabled > 0
ORDER BY for_disabled DESC, label
