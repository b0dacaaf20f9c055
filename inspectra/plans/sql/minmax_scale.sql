WITH flat AS (
  SELECT DISTINCT
    CASE WHEN b.categories IS NULL THEN NULL ELSE list_transform(b.categories, lambda c: c.title) END AS food,
    b.coordinates.latitude AS latitude, b.coordinates.longitude AS longitude, b.display_phone AS display_phone,
    b.distance AS distance, b.id AS id, b.is_closed AS is_closed, b.name AS listing_name, b.price AS price,
    b.rating AS rating, b.review_count AS review_count, b.location.address1 AS address1, b.location.city AS city,
    b.location.country AS country, b.location.state AS state, b.location.zip_code AS zip_code
  FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
),
r AS (
  SELECT min(rating) AS lo_r, max(rating) AS hi_r, min(review_count)::DOUBLE AS lo_c, max(review_count)::DOUBLE AS hi_c,
         min(distance) AS lo_d, max(distance) AS hi_d, min(latitude) AS lo_la, max(latitude) AS hi_la,
         min(longitude) AS lo_lo, max(longitude) AS hi_lo
  FROM flat
)
SELECT id,
  CASE WHEN hi_r = lo_r THEN rating ELSE (rating - lo_r) / (hi_r - lo_r) END AS rating,
  CASE WHEN hi_c = lo_c THEN review_count::DOUBLE ELSE (review_count - lo_c) / (hi_c - lo_c) END AS review_count,
  CASE WHEN hi_d = lo_d THEN distance ELSE (distance - lo_d) / (hi_d - lo_d) END AS distance,
  CASE WHEN hi_la = lo_la THEN latitude ELSE (latitude - lo_la) / (hi_la - lo_la) END AS latitude,
  CASE WHEN hi_lo = lo_lo THEN longitude ELSE (longitude - lo_lo) / (hi_lo - lo_lo) END AS longitude
FROM flat, r
