WITH ins AS (
  SELECT phone, array_to_string(list_transform(string_split(dba, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') AS name,
         CASE WHEN building IS NULL OR street IS NULL THEN NULL
              ELSE array_to_string(list_transform(string_split(building, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') || ' ' || array_to_string(list_transform(string_split(street, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') END AS address,
         inspection_date, violation_code, score, grade, inspection_type, cuisine_description,
         critical_flag, boro, zipcode
  FROM inspections
),
ins_t AS (SELECT *, regexp_split_to_array(regexp_replace(coalesce(name, ''), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS ta FROM ins WHERE address IS NOT NULL),
lst AS (
  SELECT b.display_phone AS display_phone, b.coordinates.latitude AS latitude,
         b.coordinates.longitude AS longitude, b.price AS price, b.rating AS rating,
         b.review_count AS review_count, b.location.address1 AS address1, b.name AS listing_name,
         b.location.city AS city, b.location.country AS country, b.location.state AS state,
         b.location.zip_code AS zip_code
  FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
),
lst_t AS (SELECT *, regexp_split_to_array(regexp_replace(coalesce(listing_name, ''), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS tb FROM lst WHERE address1 IS NOT NULL),
linked AS (
  SELECT DISTINCT i.phone, l.display_phone, i.name, i.address, l.latitude, l.longitude, l.price,
         l.rating, l.review_count, i.inspection_date, i.violation_code, l.address1, i.score, i.grade,
         i.inspection_type, i.cuisine_description, i.critical_flag, l.listing_name, l.city, l.country,
         l.state, l.zip_code, i.boro, i.zipcode
  FROM ins_t i JOIN lst_t l ON i.address = l.address1 AND (regexp_replace(coalesce(i.phone, ''), '[^0-9]', '', 'g') = regexp_replace(coalesce(l.display_phone, ''), '[^0-9]', '', 'g') OR coalesce(list_sum([least(len([x FOR x IN i.ta IF x = w]), len([y FOR y IN l.tb IF y = w])) FOR w IN list_distinct(i.ta) IF w <> '']), 0) >= floor(0.8 * least(len(i.ta), len(l.tb))))
),
keyed AS (
  SELECT *, coalesce(phone, '') AS pkey,
         CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_strptime(inspection_date, '%m/%d/%Y') END AS strptime_date
  FROM linked
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY pkey ORDER BY strptime_date DESC NULLS LAST, grade DESC NULLS LAST, score DESC NULLS LAST, name DESC NULLS LAST, display_phone DESC NULLS LAST, address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, price DESC NULLS LAST, rating DESC NULLS LAST, review_count DESC NULLS LAST, address1 DESC NULLS LAST, inspection_type DESC NULLS LAST, cuisine_description DESC NULLS LAST, critical_flag DESC NULLS LAST, listing_name DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, boro DESC NULLS LAST, zipcode DESC NULLS LAST) AS rn FROM keyed
  ) WHERE rn = 1
),
codes AS (
  SELECT pkey, list(coalesce(violation_code, '') ORDER BY coalesce(violation_code, '')) AS violation_codes,
         count(*) AS violation_count
  FROM keyed GROUP BY pkey
),
restaurants AS (
  SELECT l.pkey AS phone, l.display_phone, l.name, l.address, l.latitude, l.longitude, l.price, l.rating,
         l.review_count, l.inspection_date, l.address1, l.score, l.grade, l.inspection_type,
         l.cuisine_description, l.critical_flag, l.listing_name, l.city, l.country, l.state,
         l.zip_code, l.boro, l.zipcode, c.violation_codes, c.violation_count
  FROM latest l JOIN codes c USING (pkey)
)
SELECT phone, name, grade, violation_codes FROM restaurants WHERE array_to_string(violation_codes, '|') <> ''
