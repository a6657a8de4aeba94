-- uses: parsed_pages
SELECT run, page, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos,
       coalesce(unnest(elements), JSON 'null') AS record
FROM parsed_pages
