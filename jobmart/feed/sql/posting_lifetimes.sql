-- uses: project_postings
WITH crawls AS (
    SELECT run, row_number() OVER (ORDER BY run) AS crawl FROM (SELECT DISTINCT run FROM feed_pages)
), lives AS (
    SELECT sector_economico, min(crawl) OVER code AS born,
           CAST(crawl - min(crawl) OVER code + 1 AS INTEGER) AS lifetime,
           crawl < (SELECT max(crawl) FROM crawls) AS has_ended
    FROM project_postings JOIN crawls USING (run)
    WINDOW code AS (PARTITION BY codigo_vacante)
    QUALIFY row_number() OVER (code ORDER BY run DESC, page DESC, pos DESC) = 1
), endings AS (
    SELECT sector_economico, lifetime, count(*) AS ended
    FROM lives WHERE born > 1 AND has_ended GROUP BY ALL
), risks AS (
    SELECT sector_economico, lifetime,
           ended + (SELECT count(*) FROM lives
                    WHERE born > 1 AND lives.lifetime > endings.lifetime
                      AND lives.sector_economico IS NOT DISTINCT FROM endings.sector_economico
           ) AS at_risk,
           ended
    FROM endings
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY sector_economico ORDER BY lifetime)
              AS survival
FROM risks
