SELECT request_id, fetched_at, CAST(pos - 1 AS INTEGER) AS position, b.id AS business_id,
       b.name AS business_name, b.distance AS distance
FROM (SELECT request_id, fetched_at, unnest(businesses) AS b, unnest(generate_series(1, len(businesses))) AS pos
      FROM listing_responses WHERE businesses IS NOT NULL AND len(businesses) > 0)
