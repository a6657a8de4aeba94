-- uses: parsed_pages, converted_records
WITH loads AS (
    SELECT *, greatest(first_page, coalesce(ultima_pagina + 1, first_page)) AS desde
    FROM crawl_ranges
), readable_pages AS (
    SELECT run, page,
           count(*) FILTER (status IN ('ok', 'skipped')) AS handled,
           count(*) FILTER (status IN ('rejected', 'partial')) AS faulty
    FROM parsed_pages
    LEFT JOIN converted_records USING (run, page)
    WHERE readable
    GROUP BY run, page
)
SELECT range_id, loads.run, desde, greatest(last_page - desde + 1, 0) AS pending,
       coalesce(max(page), max(loads.ultima_pagina)) AS ultima_pagina,
       CAST(coalesce(max(loads.insertados), 0) + coalesce(sum(handled), 0) AS BIGINT) AS insertados,
       CAST(coalesce(max(loads.errores), 0) + coalesce(sum(faulty), 0) + pending - count(page)
            AS BIGINT) AS errores
FROM loads
LEFT JOIN readable_pages ON readable_pages.run = loads.run AND page BETWEEN desde AND last_page
GROUP BY range_id, loads.run, desde, last_page
