WITH rows AS (
  SELECT camis, CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS d, grade, score FROM inspections WHERE grade IN ('A', 'B', 'C')
),
per_date AS (
  SELECT camis, d, max(grade) AS grade, max(score) AS score FROM rows WHERE d IS NOT NULL GROUP BY camis, d
)
SELECT camis, d AS latest_date, grade, score FROM (
  SELECT *, row_number() OVER (PARTITION BY camis ORDER BY d DESC) AS rn FROM per_date
) WHERE rn = 1
