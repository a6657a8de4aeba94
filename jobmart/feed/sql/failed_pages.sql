-- uses: parsed_pages
WITH requested AS (
    SELECT DISTINCT run, unnest(generate_series(first_page, last_page)) AS page
    FROM crawl_ranges
)
SELECT run, page, CASE WHEN body <> '' THEN 'malformed' ELSE 'missing' END AS reason
FROM requested
LEFT JOIN parsed_pages USING (run, page)
WHERE readable IS NOT TRUE
