-- uses: crawled_values
WITH crawls AS (
    SELECT run, lag(run) OVER (ORDER BY run) AS earlier_run
    FROM (SELECT DISTINCT run FROM feed_pages)
    QUALIFY earlier_run IS NOT NULL
), later AS (
    SELECT crawled_values.* FROM crawled_values JOIN crawls USING (run)
), earlier AS (
    SELECT crawls.run, codigo_vacante, field, value
    FROM crawled_values JOIN crawls ON crawled_values.run = earlier_run
)
SELECT run, codigo_vacante,
       CASE WHEN count(earlier.field) = 0 THEN 'appeared'
            WHEN count(later.field) = 0 THEN 'disappeared'
            ELSE 'changed' END AS change,
       string_agg(field, ',' ORDER BY field) FILTER (earlier.field = later.field) AS changed_fields
FROM later
FULL JOIN earlier USING (run, codigo_vacante, field)
WHERE later.value IS DISTINCT FROM earlier.value
GROUP BY run, codigo_vacante
