WITH paid AS (
    SELECT sector_economico, cantidad_vacantes AS weight,
           list_avg([CAST(replace(amount, '.', '') AS DOUBLE)
                     FOR amount IN regexp_extract_all(rango_salarial, '\$([0-9][0-9.]*)', 1)])
               AS pay
    FROM vacantes
    WHERE sector_economico IS NOT NULL AND cantidad_vacantes > 0
), cumulated AS (
    SELECT *, 2 * sum(weight) OVER (PARTITION BY sector_economico ORDER BY pay)
              >= sum(weight) OVER (PARTITION BY sector_economico) AS past_half
    FROM paid
    WHERE pay IS NOT NULL
)
SELECT sector_economico, count(*) AS postings, CAST(sum(weight) AS BIGINT) AS plazas,
       min(pay) FILTER (past_half) AS median_pay, sum(pay * weight) / sum(weight) AS mean_pay
FROM cumulated
GROUP BY sector_economico
