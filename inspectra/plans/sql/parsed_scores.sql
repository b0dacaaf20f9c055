SELECT score, CAST(score AS VARCHAR) AS score_text, coalesce(CAST(score AS DOUBLE), 0.0) AS value
FROM (SELECT DISTINCT score FROM inspections)
