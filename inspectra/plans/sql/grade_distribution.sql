SELECT grade, count(*) AS n_rows, count(DISTINCT camis) AS n_camis FROM inspections GROUP BY grade
