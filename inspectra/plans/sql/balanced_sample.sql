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
recovered AS (
  SELECT * EXCLUDE (grade), max(grade) OVER (PARTITION BY name, address, inspection_date) AS grade
  FROM linked
),
graded AS (
  SELECT phone, display_phone, name, address, latitude, longitude, price, rating, review_count, inspection_date, violation_code, address1, score, grade, inspection_type, cuisine_description, critical_flag, listing_name, city, country, state, zip_code, boro, zipcode FROM recovered
  WHERE grade IS NOT NULL
    AND position('reopen' IN coalesce(inspection_type, '')) = 0
    AND position('Non-operational' IN coalesce(inspection_type, '')) = 0
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY grade
      ORDER BY md5(concat_ws('|', '42', phone, name, address, listing_name, inspection_date,
                             inspection_type, critical_flag, coalesce(violation_code, ''),
                             coalesce(CAST(score AS VARCHAR), ''))), phone ASC NULLS FIRST, display_phone ASC NULLS FIRST, name ASC NULLS FIRST, address ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, price ASC NULLS FIRST, rating ASC NULLS FIRST, review_count ASC NULLS FIRST, inspection_date ASC NULLS FIRST, violation_code ASC NULLS FIRST, address1 ASC NULLS FIRST, score ASC NULLS FIRST, grade ASC NULLS FIRST, inspection_type ASC NULLS FIRST, cuisine_description ASC NULLS FIRST, critical_flag ASC NULLS FIRST, listing_name ASC NULLS FIRST, city ASC NULLS FIRST, country ASC NULLS FIRST, state ASC NULLS FIRST, zip_code ASC NULLS FIRST, boro ASC NULLS FIRST, zipcode ASC NULLS FIRST) AS rn
  FROM graded WHERE grade IN ('A', 'B', 'C')
),
balanced AS (
  SELECT phone, display_phone, name, address, latitude, longitude, price, rating, review_count, inspection_date, violation_code, address1, score, grade, inspection_type, cuisine_description, critical_flag, listing_name, city, country, state, zip_code, boro, zipcode FROM ranked
  WHERE rn <= (SELECT count(*) FROM graded WHERE grade = 'C')
    AND price IS NOT NULL AND score IS NOT NULL
)
SELECT * FROM balanced
