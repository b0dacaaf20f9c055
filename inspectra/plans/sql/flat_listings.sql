SELECT DISTINCT
  CASE WHEN b.categories IS NULL THEN NULL ELSE list_transform(b.categories, lambda c: c.title) END AS food,
  b.coordinates.latitude AS latitude, b.coordinates.longitude AS longitude, b.display_phone AS display_phone,
  b.distance AS distance, b.id AS id, b.is_closed AS is_closed, b.name AS listing_name, b.price AS price,
  b.rating AS rating, b.review_count AS review_count, b.location.address1 AS address1, b.location.city AS city,
  b.location.country AS country, b.location.state AS state, b.location.zip_code AS zip_code
FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
