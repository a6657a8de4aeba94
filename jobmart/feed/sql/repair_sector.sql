-- uses: converted_records
SELECT run, page, pos, raw_sector, sector_economico
FROM converted_records
WHERE is_object
