SELECT i.violation_code, i.cuisine_description, v.slot, count(*) AS n_rows,
       count(*) FILTER (WHERE i.grade = 'A') AS n_a, count(*) FILTER (WHERE i.grade = 'B') AS n_b,
       count(*) FILTER (WHERE i.grade = 'C') AS n_c, avg(i.score) AS mean_score
FROM inspections i JOIN cuisine_vocab v ON i.cuisine_description = v.cuisine
WHERE i.violation_code IS NOT NULL AND i.violation_code <> '' AND i.score IS NOT NULL AND i.score >= 0
  AND i.grade IN ('A', 'B', 'C')
GROUP BY i.violation_code, i.cuisine_description, v.slot
