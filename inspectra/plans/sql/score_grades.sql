SELECT score, CASE WHEN score < 13.5 THEN 'A' WHEN score < 27.5 THEN 'B' ELSE 'C' END AS implied_grade
FROM (SELECT DISTINCT score FROM inspections WHERE score IS NOT NULL)
