WITH counts AS (
  SELECT cuisine_description, count(*) AS n_rows FROM inspections WHERE cuisine_description IS NOT NULL GROUP BY cuisine_description
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY n_rows DESC, cuisine_description ASC) - 1 AS INTEGER) AS cuisine_index,
         count(*) OVER () AS k
  FROM counts
)
SELECT cuisine_description, n_rows, cuisine_index,
       list_transform(generate_series(0, k - 2), lambda i: CASE WHEN i = cuisine_index THEN 1.0 ELSE 0.0 END) AS one_hot
FROM ranked
