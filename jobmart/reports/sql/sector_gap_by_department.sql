WITH labelled AS (
    SELECT departamento, sector_economico
    FROM vacantes
    WHERE departamento IS NOT NULL AND sector_economico IS NOT NULL
), cells AS (
    SELECT departamento, count(*) AS in_department, histogram(sector_economico) AS own,
           (SELECT count(*) FROM labelled) AS overall,
           unnest((SELECT map_entries(histogram(sector_economico)) FROM labelled)) AS sector
    FROM labelled
    GROUP BY departamento
)
SELECT departamento, sector.key AS sector_economico,
       CAST(coalesce(own[sector.key], 0) AS BIGINT) AS total,
       in_department * sector.value / overall AS expected,
       total / expected AS quotient
FROM cells
