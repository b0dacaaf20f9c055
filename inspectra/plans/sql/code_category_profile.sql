WITH ins AS (
  SELECT camis, phone, array_to_string(list_transform(string_split(dba, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') AS name,
         CASE WHEN building IS NULL OR street IS NULL THEN NULL
              ELSE array_to_string(list_transform(string_split(building, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') || ' ' || array_to_string(list_transform(string_split(street, ' '), lambda w: upper(left(lower(replace(w, 'İ', 'i̇')), 1)) || substr(lower(replace(w, 'İ', 'i̇')), 2)), ' ') END AS address,
         inspection_date, violation_code, score, grade, inspection_type, cuisine_description,
         critical_flag, boro, zipcode
  FROM inspections
),
ins_t AS (SELECT *, regexp_split_to_array(regexp_replace(coalesce(name, ''), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS ta FROM ins WHERE address IS NOT NULL),
lst AS (
  SELECT b.id AS id, b.categories AS categories, b.display_phone AS display_phone, b.coordinates.latitude AS latitude,
         b.coordinates.longitude AS longitude, b.price AS price, b.rating AS rating,
         b.review_count AS review_count, b.location.address1 AS address1, b.name AS listing_name,
         b.location.city AS city, b.location.country AS country, b.location.state AS state,
         b.location.zip_code AS zip_code
  FROM (SELECT unnest(businesses) AS b FROM listing_responses WHERE businesses IS NOT NULL)
),
lst_t AS (SELECT *, regexp_split_to_array(regexp_replace(coalesce(listing_name, ''), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS tb FROM lst WHERE address1 IS NOT NULL),
linked AS (
  SELECT DISTINCT i.camis, l.categories
  FROM ins_t i JOIN lst_t l ON i.address = l.address1 AND (regexp_replace(coalesce(i.phone, ''), '[^0-9]', '', 'g') = regexp_replace(coalesce(l.display_phone, ''), '[^0-9]', '', 'g') OR coalesce(list_sum([least(len([x FOR x IN i.ta IF x = w]), len([y FOR y IN l.tb IF y = w])) FOR w IN list_distinct(i.ta) IF w <> '']), 0) >= floor(0.8 * least(len(i.ta), len(l.tb))))
),
has AS (
  SELECT DISTINCT camis, c.title AS category FROM (SELECT camis, unnest(categories) AS c FROM linked) WHERE c.title IS NOT NULL
),
cited AS (SELECT DISTINCT camis, violation_code FROM inspections WHERE violation_code IS NOT NULL),
totals AS (SELECT category, count(*) AS category_establishments FROM has GROUP BY category)
SELECT violation_code, category, count(*) AS n_establishments, category_establishments,
       count(*) / category_establishments AS share
FROM cited JOIN has USING (camis) JOIN totals USING (category)
GROUP BY violation_code, category, category_establishments
