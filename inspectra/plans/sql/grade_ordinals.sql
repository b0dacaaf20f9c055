SELECT grade, CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'P' THEN 4 ELSE 0 END AS ordinal
FROM (SELECT DISTINCT grade FROM inspections)
