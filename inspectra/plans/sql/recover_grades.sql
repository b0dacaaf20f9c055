SELECT camis, inspection_date, inspection_type, violation_code, grade,
       max(grade) OVER (PARTITION BY camis, inspection_date) AS recovered_grade
FROM inspections
