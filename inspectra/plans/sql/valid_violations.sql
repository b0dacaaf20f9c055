WITH valid AS (
  SELECT violation_code, score, grade FROM inspections
  WHERE violation_code IS NOT NULL AND violation_code <> '' AND score IS NOT NULL AND score >= 0
    AND grade IN ('A', 'B', 'C')
)
SELECT * FROM valid
