SELECT raw, regexp_replace(raw, '[^0-9]', '', 'g') AS digits FROM (
  SELECT phone AS raw FROM inspections
  UNION
  SELECT b.display_phone AS raw FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
) WHERE raw IS NOT NULL
