-- uses: failed_pages
SELECT run, min(page) AS first_page, max(page) AS last_page
FROM (
    SELECT *, page - row_number() OVER (PARTITION BY run ORDER BY page) AS stretch FROM failed_pages
)
GROUP BY run, stretch
