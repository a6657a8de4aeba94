-- uses: label_totals
SELECT label AS sector_economico, remote AS total
FROM label_totals
WHERE dimension = 'sector_economico' AND remote > 0
ORDER BY remote DESC, label
LIMIT 10
