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
insp AS (
  SELECT camis, inspection_date, inspection_type, max(grade) AS grade
  FROM inspections GROUP BY camis, inspection_date, inspection_type
),
sums AS (
  SELECT i.camis, i.inspection_date, i.inspection_type,
         sum(coalesce(c.n_a, 0)) AS c_a, sum(coalesce(c.n_b, 0)) AS c_b, sum(coalesce(c.n_c, 0)) AS c_c
  FROM inspections i LEFT JOIN counts c ON i.violation_code = c.violation_code
  GROUP BY i.camis, i.inspection_date, i.inspection_type
)
SELECT g.camis, g.inspection_date, g.inspection_type, g.grade,
       s.c_a / (SELECT count(*) FROM valid)::DOUBLE AS s_a, s.c_b / (SELECT count(*) FROM valid)::DOUBLE AS s_b,
       s.c_c / (SELECT count(*) FROM valid)::DOUBLE AS s_c
FROM insp g JOIN sums s
  ON g.camis = s.camis AND g.inspection_date = s.inspection_date
 AND g.inspection_type IS NOT DISTINCT FROM s.inspection_type
WHERE g.grade IN ('B', 'C') AND s.c_a >= s.c_b AND s.c_a >= s.c_c
