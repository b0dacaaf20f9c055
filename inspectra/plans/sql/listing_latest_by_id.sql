WITH occ AS (
  SELECT request_id, fetched_at, b, pos
  FROM (SELECT request_id, fetched_at, unnest(businesses) AS b, unnest(generate_series(1, len(businesses))) AS pos
        FROM listing_responses WHERE businesses IS NOT NULL AND len(businesses) > 0)
  WHERE b.id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY b.id ORDER BY fetched_at DESC, request_id DESC, pos ASC) AS rn,
         count(DISTINCT request_id) OVER (PARTITION BY b.id) AS n_responses
  FROM occ
)
SELECT b.id AS id, b.name AS name, b.display_phone AS display_phone, b.location.address1 AS address1,
       b.price AS price, b.rating AS rating, b.review_count AS review_count, b.is_closed AS is_closed,
       fetched_at, n_responses
FROM ranked WHERE rn = 1
