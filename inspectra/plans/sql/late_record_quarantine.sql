SELECT camis, inspection_date, inspection_type, violation_code, record_date,
       CAST(date_diff('day', CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END, CAST(record_date AS DATE)) AS INTEGER) AS lag_days
FROM inspections
WHERE CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END IS NOT NULL AND inspection_date <> '01/01/1900'
  AND date_diff('day', CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END, CAST(record_date AS DATE)) > 90
