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
vals AS (
  SELECT coalesce(rating, 0.0) AS rating,
         coalesce(list_reduce(list_prepend(0::DOUBLE, list_transform(string_split(price, ''), lambda ch: CASE WHEN ch BETWEEN '0' AND '9' THEN ord(ch) - 48 WHEN ch BETWEEN 'a' AND 'z' THEN ord(ch) - 97 WHEN ch BETWEEN 'A' AND 'Z' THEN ord(ch) - 65 ELSE ord(ch) - 20 END::DOUBLE)), lambda acc, v: acc * 37 + v), 0) AS price,
         coalesce(CAST(review_count AS DOUBLE), 0.0) AS review_count,
         coalesce(CAST(score AS DOUBLE), 0.0) AS score,
         coalesce(list_reduce(list_prepend(0::DOUBLE, list_transform(string_split(grade, ''), lambda ch: CASE WHEN ch BETWEEN '0' AND '9' THEN ord(ch) - 48 WHEN ch BETWEEN 'a' AND 'z' THEN ord(ch) - 97 WHEN ch BETWEEN 'A' AND 'Z' THEN ord(ch) - 65 ELSE ord(ch) - 20 END::DOUBLE)), lambda acc, v: acc * 37 + v), 0) AS grade
  FROM linked
),
long AS (
  SELECT 'rating' AS col_a, 'rating' AS col_b, rating AS a, rating AS b FROM vals
  UNION ALL SELECT 'rating', 'price', rating, price FROM vals
  UNION ALL SELECT 'rating', 'review_count', rating, review_count FROM vals
  UNION ALL SELECT 'rating', 'score', rating, score FROM vals
  UNION ALL SELECT 'rating', 'grade', rating, grade FROM vals
  UNION ALL SELECT 'price', 'rating', price, rating FROM vals
  UNION ALL SELECT 'price', 'price', price, price FROM vals
  UNION ALL SELECT 'price', 'review_count', price, review_count FROM vals
  UNION ALL SELECT 'price', 'score', price, score FROM vals
  UNION ALL SELECT 'price', 'grade', price, grade FROM vals
  UNION ALL SELECT 'review_count', 'rating', review_count, rating FROM vals
  UNION ALL SELECT 'review_count', 'price', review_count, price FROM vals
  UNION ALL SELECT 'review_count', 'review_count', review_count, review_count FROM vals
  UNION ALL SELECT 'review_count', 'score', review_count, score FROM vals
  UNION ALL SELECT 'review_count', 'grade', review_count, grade FROM vals
  UNION ALL SELECT 'score', 'rating', score, rating FROM vals
  UNION ALL SELECT 'score', 'price', score, price FROM vals
  UNION ALL SELECT 'score', 'review_count', score, review_count FROM vals
  UNION ALL SELECT 'score', 'score', score, score FROM vals
  UNION ALL SELECT 'score', 'grade', score, grade FROM vals
  UNION ALL SELECT 'grade', 'rating', grade, rating FROM vals
  UNION ALL SELECT 'grade', 'price', grade, price FROM vals
  UNION ALL SELECT 'grade', 'review_count', grade, review_count FROM vals
  UNION ALL SELECT 'grade', 'score', grade, score FROM vals
  UNION ALL SELECT 'grade', 'grade', grade, grade FROM vals
)
SELECT col_a, col_b,
       CASE WHEN var_samp(a) > 0 AND var_samp(b) > 0
            THEN CASE WHEN col_a = col_b THEN 1.0 ELSE covar_samp(a, b) / sqrt(var_samp(a) * var_samp(b)) END END AS corr
FROM long GROUP BY col_a, col_b
