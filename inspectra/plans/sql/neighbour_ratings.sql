WITH occurrences AS (
  SELECT request_id, fetched_at, unnest(businesses) AS b, generate_subscripts(businesses, 1) AS place FROM listing_responses
),
listings AS (
  SELECT b.id AS id, b.rating AS rating, radians(b.coordinates.latitude) AS lat, radians(b.coordinates.longitude) AS lon
  FROM occurrences WHERE b.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY fetched_at DESC, request_id DESC, place) = 1
),
placed AS (SELECT * FROM listings WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT a.id, o.rating AS other
  FROM placed a JOIN placed o ON a.id <> o.id
   AND 2 * 6371000 * asin(sqrt(least(1, sin((a.lat - o.lat) / 2) ** 2 + cos(a.lat) * cos(o.lat) * sin((a.lon - o.lon) / 2) ** 2))) <= 250
)
SELECT p.id, p.rating, count(q.id) AS n_neighbours, avg(q.other) AS mean_rating,
       count(*) FILTER (WHERE q.other < p.rating) AS n_lower, count(*) FILTER (WHERE q.other > p.rating) AS n_higher
FROM placed p LEFT JOIN pairs q ON p.id = q.id GROUP BY p.id, p.rating
