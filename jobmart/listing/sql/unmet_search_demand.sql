WITH asked AS (
    SELECT request_id, CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS day,
           nullif(departamento, '') AS departamento, nullif(nivel_estudios, '') AS nivel_estudios,
           nullif(tipo_contrato, '') AS tipo_contrato, nullif(rango_salarial, '') AS rango_salarial
    FROM listing_requests
), versions AS (
    SELECT codigo_vacante, departamento, nivel_estudios, tipo_contrato, rango_salarial,
           fecha_publicacion, fecha_vencimiento, update_id,
           CAST(make_timestamp(epoch_us(seen_at)) AS DATE) AS seen
    FROM posting_updates
    UNION ALL
    SELECT codigo_vacante, departamento, nivel_estudios, tipo_contrato, rango_salarial,
           fecha_publicacion, fecha_vencimiento, NULL, DATE '0001-01-01'
    FROM vacantes
), states AS (
    SELECT * FROM (SELECT DISTINCT day FROM asked) JOIN versions ON seen <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, codigo_vacante ORDER BY update_id DESC NULLS LAST) = 1
), supplied AS (
    SELECT *, (
        SELECT count(*) FROM states s
        WHERE s.day = a.day AND fecha_publicacion <= s.day
          AND coalesce(fecha_vencimiento >= s.day, true)
          AND (a.departamento IS NULL OR a.departamento = s.departamento)
          AND (a.nivel_estudios IS NULL OR a.nivel_estudios = s.nivel_estudios)
          AND (a.tipo_contrato IS NULL OR a.tipo_contrato = s.tipo_contrato)
          AND (a.rango_salarial IS NULL OR a.rango_salarial = s.rango_salarial)
    ) AS supply
    FROM asked a
)
SELECT departamento, nivel_estudios, tipo_contrato, rango_salarial, count(*) AS requests,
       count(*) FILTER (supply = 0) AS unmet, avg(supply) AS mean_supply
FROM supplied
GROUP BY ALL
