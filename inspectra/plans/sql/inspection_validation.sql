WITH flagged AS (
  SELECT CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END IS NULL AS bad_date,
         coalesce(score < 0, false) AS negative_score,
         grade IS NOT NULL AND grade NOT IN ('A', 'B', 'C', 'P', 'Z', 'N') AS unknown_grade,
         violation_code IS NOT NULL AND violation_code NOT IN (SELECT violation_code FROM violation_catalog) AS unknown_code,
         phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]{10}') AS bad_phone
  FROM inspections
)
SELECT * FROM (VALUES
  ('bad_date', (SELECT count(*) FROM flagged WHERE bad_date)),
  ('negative_score', (SELECT count(*) FROM flagged WHERE negative_score)),
  ('unknown_grade', (SELECT count(*) FROM flagged WHERE unknown_grade)),
  ('unknown_code', (SELECT count(*) FROM flagged WHERE unknown_code)),
  ('bad_phone', (SELECT count(*) FROM flagged WHERE bad_phone))
) AS t(rule, n_rows)
