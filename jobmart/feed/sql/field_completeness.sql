-- uses: raw_records, raw_fields
SELECT field, count(*) AS present,
       count(*) FILTER (falsy AND json_type NOT IN ('array', 'object')) AS missing,
       floor(1000 * missing / (SELECT count(*) FROM raw_records WHERE json_type(record) = 'OBJECT')
             + 0.5) / 10 AS pct
FROM raw_fields
GROUP BY field
