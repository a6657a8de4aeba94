-- uses: geography_rollup
SELECT departamento, para_discapacidad AS total
FROM geography_rollup
WHERE level = 'department' AND para_discapacidad > 0
ORDER BY para_discapacidad DESC, departamento NULLS FIRST
LIMIT 15
