-- uses: parsed_pages
WITH pauses AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY run ORDER BY fetched_at) AS pause
    FROM parsed_pages
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
              OVER (PARTITION BY run ORDER BY fetched_at) AS stretch
    FROM pauses
)
SELECT run, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS pages,
       count(*) FILTER (NOT readable) AS unreadable,
       CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS records
FROM numbered
GROUP BY run, stretch
