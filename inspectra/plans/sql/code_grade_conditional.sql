WITH valid AS (
  SELECT violation_code, score, grade FROM inspections
  WHERE violation_code IS NOT NULL AND violation_code <> '' AND score IS NOT NULL AND score >= 0
    AND grade IN ('A', 'B', 'C')
),
counts AS (
  SELECT violation_code, count(*) AS n_rows,
         count(*) FILTER (WHERE grade = 'A') AS n_a, count(*) FILTER (WHERE grade = 'B') AS n_b,
         count(*) FILTER (WHERE grade = 'C') AS n_c, avg(score) AS mean_score
  FROM valid GROUP BY violation_code
)
SELECT violation_code, n_a / n_rows::DOUBLE AS p_a, n_b / n_rows::DOUBLE AS p_b,
       n_c / n_rows::DOUBLE AS p_c, CASE WHEN n_a >= n_b AND n_a >= n_c THEN 'A' WHEN n_b >= n_c THEN 'B' ELSE 'C' END AS modal_grade
FROM counts
