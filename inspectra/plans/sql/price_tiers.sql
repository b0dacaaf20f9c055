SELECT price, CASE WHEN price IN ('$', '$$', '$$$', '$$$$') THEN length(price) ELSE 0 END AS price_tier
FROM (SELECT DISTINCT b.price AS price FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL))
