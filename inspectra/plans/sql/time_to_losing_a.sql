WITH graded AS (
  SELECT camis, CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) AS d, max(grade) AS grade
  FROM inspections
  WHERE regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND inspection_date <> '01/01/1900' AND grade IN ('A', 'B', 'C')
    AND NOT contains(coalesce(inspection_type, ''), 'reopen') AND NOT contains(coalesce(inspection_type, ''), 'Non-operational')
  GROUP BY 1, 2 HAVING d IS NOT NULL
),
entered AS (SELECT camis, min(d) AS first_a FROM graded WHERE grade = 'A' GROUP BY camis),
spells AS (
  SELECT camis, first_a, min(d) FILTER (WHERE grade <> 'A') AS lost, max(d) AS last_day
  FROM graded JOIN entered USING (camis) WHERE d >= first_a GROUP BY camis, first_a
),
ends AS (
  SELECT cuisine_description, lost IS NOT NULL AS lost, CAST(coalesce(lost, last_day) - first_a AS INT) AS day
  FROM spells JOIN (SELECT camis, max(cuisine_description) AS cuisine_description FROM inspections GROUP BY camis) USING (camis)
),
days AS (
  SELECT e.cuisine_description, e.day, count(*) AS n_lost,
         (SELECT count(*) FROM ends o WHERE o.cuisine_description IS NOT DISTINCT FROM e.cuisine_description AND o.day >= e.day) AS n_at_risk
  FROM ends e WHERE e.lost GROUP BY ALL
)
SELECT cuisine_description, day, n_at_risk, n_lost,
       product(1 - n_lost / n_at_risk) OVER (PARTITION BY cuisine_description ORDER BY day) AS survival
FROM days
