-- uses: field_completeness
SELECT field, missing, pct
FROM field_completeness
WHERE missing > 0
ORDER BY missing DESC, field
