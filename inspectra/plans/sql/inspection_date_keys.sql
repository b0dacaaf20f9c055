SELECT inspection_date, CAST(strftime(CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END, '%Y%m%d') AS INTEGER) AS date_key
FROM (SELECT DISTINCT inspection_date FROM inspections)
