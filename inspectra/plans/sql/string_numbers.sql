SELECT text, coalesce(list_reduce(list_prepend(0::DOUBLE, list_transform(string_split(text, ''), lambda ch: CASE WHEN ch BETWEEN '0' AND '9' THEN ord(ch) - 48 WHEN ch BETWEEN 'a' AND 'z' THEN ord(ch) - 97 WHEN ch BETWEEN 'A' AND 'Z' THEN ord(ch) - 65 ELSE ord(ch) - 20 END::DOUBLE)), lambda acc, v: acc * 37 + v), 0) AS value FROM (
  SELECT b.price AS text FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
  UNION
  SELECT grade AS text FROM inspections
)
