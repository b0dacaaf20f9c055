WITH keyed AS (SELECT *, CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS d FROM inspections),
latest AS (
  SELECT * FROM (
    SELECT camis, d, grade, score,
           row_number() OVER (PARTITION BY camis ORDER BY d DESC NULLS LAST, grade DESC NULLS LAST, score DESC NULLS LAST) AS rn
    FROM keyed
  ) WHERE rn = 1
),
agg AS (
  SELECT camis, max(dba) AS dba,
         list(coalesce(violation_code, '') ORDER BY coalesce(violation_code, '')) AS violation_codes,
         count(*) AS violation_count
  FROM keyed GROUP BY camis
)
SELECT a.camis, a.dba, a.violation_codes, a.violation_count, l.d AS latest_date, l.score AS latest_score,
       l.grade AS latest_grade
FROM agg a JOIN latest l USING (camis)
