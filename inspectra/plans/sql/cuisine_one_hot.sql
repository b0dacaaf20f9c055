WITH vocab AS (SELECT list(cuisine ORDER BY slot) AS v FROM cuisine_vocab)
SELECT c.cuisine_description, coalesce(CAST(list_position(vocab.v, c.cuisine_description) - 1 AS INTEGER), -1) AS slot,
       list_transform(vocab.v, lambda x: CASE WHEN x = c.cuisine_description THEN 1.0 ELSE 0.0 END) AS one_hot
FROM (SELECT DISTINCT cuisine_description FROM inspections) c, vocab
