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
),
sums AS (
  SELECT i.camis, sum(coalesce(c.n_a, 0)) AS c_a, sum(coalesce(c.n_b, 0)) AS c_b, sum(coalesce(c.n_c, 0)) AS c_c
  FROM inspections i LEFT JOIN counts c ON i.violation_code = c.violation_code
  WHERE i.violation_code IS NOT NULL
  GROUP BY i.camis
)
SELECT camis, c_a / (SELECT count(*) FROM valid)::DOUBLE AS s_a, c_b / (SELECT count(*) FROM valid)::DOUBLE AS s_b,
       c_c / (SELECT count(*) FROM valid)::DOUBLE AS s_c,
       CASE WHEN c_a >= c_b AND c_a >= c_c THEN 'A' WHEN c_b >= c_c THEN 'B' ELSE 'C' END AS estimated_grade
FROM sums
