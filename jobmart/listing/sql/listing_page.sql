-- uses: listing
SELECT * EXCLUDE (total, page, "limit", position)
FROM listing
ORDER BY position
