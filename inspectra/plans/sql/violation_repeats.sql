WITH kept AS (
  SELECT camis, violation_code, CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) AS d
  FROM inspections
  WHERE regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND inspection_date <> '01/01/1900'
    AND position('reopen' IN coalesce(inspection_type, '')) = 0
    AND position('Non-operational' IN coalesce(inspection_type, '')) = 0
),
visits AS (
  SELECT camis, d, list(DISTINCT violation_code) FILTER (WHERE violation_code IS NOT NULL) AS codes
  FROM kept WHERE d IS NOT NULL GROUP BY camis, d
),
followed AS (
  SELECT codes, lead(codes) OVER w AS next_codes, lead(d) OVER w AS next_d FROM visits WINDOW w AS (PARTITION BY camis ORDER BY d)
),
cited AS (SELECT unnest(codes) AS violation_code, next_codes FROM followed WHERE next_d IS NOT NULL)
SELECT violation_code, count(*) AS n_cited,
       count(*) FILTER (WHERE list_contains(next_codes, violation_code)) AS n_repeated,
       count(*) FILTER (WHERE list_contains(next_codes, violation_code)) / count(*) AS repeat_share
FROM cited GROUP BY violation_code
