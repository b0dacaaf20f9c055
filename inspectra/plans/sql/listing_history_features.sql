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
  SELECT DISTINCT i.camis, l.id
  FROM ins_t i JOIN lst_t l ON i.address = l.address1 AND (regexp_replace(coalesce(i.phone, ''), '[^0-9]', '', 'g') = regexp_replace(coalesce(l.display_phone, ''), '[^0-9]', '', 'g') OR coalesce(list_sum([least(len([x FOR x IN i.ta IF x = w]), len([y FOR y IN l.tb IF y = w])) FOR w IN list_distinct(i.ta) IF w <> '']), 0) >= floor(0.8 * least(len(i.ta), len(l.tb))))
),
occ AS (
  SELECT request_id, fetched_at, b, pos
  FROM (SELECT request_id, fetched_at, unnest(businesses) AS b, unnest(generate_series(1, len(businesses))) AS pos
        FROM listing_responses WHERE businesses IS NOT NULL AND len(businesses) > 0)
  WHERE b.id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY b.id ORDER BY fetched_at DESC, request_id DESC, pos ASC) AS rn,
         count(DISTINCT request_id) OVER (PARTITION BY b.id) AS n_responses
  FROM occ
),
recovered AS (SELECT *, max(grade) OVER (PARTITION BY camis, inspection_date) AS recovered_grade FROM inspections),
visits AS (
  SELECT camis, inspection_date, max(score) FILTER (WHERE score >= 0) AS score, max(recovered_grade) AS grade,
         CASE WHEN regexp_full_match(inspection_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) END AS d
  FROM recovered
  WHERE inspection_date <> '01/01/1900' AND position('reopen' IN coalesce(inspection_type, '')) = 0
    AND position('Non-operational' IN coalesce(inspection_type, '')) = 0
  GROUP BY camis, inspection_date
),
graded AS (
  SELECT id, d, max(grade) AS g FROM linked JOIN visits USING (camis)
  WHERE grade IN ('A', 'B', 'C') AND d IS NOT NULL GROUP BY id, d
)
SELECT l.id, any_value(r.b.rating) AS rating, count(DISTINCT l.camis) AS n_establishments,
       count(v.inspection_date) AS n_visits, count(v.score) AS n_scored, avg(v.score) AS mean_score,
       count(*) FILTER (WHERE v.grade = 'A') AS n_a, count(*) FILTER (WHERE v.grade = 'B') AS n_b,
       count(*) FILTER (WHERE v.grade = 'C') AS n_c,
       (SELECT max(d) FROM graded WHERE graded.id = l.id) AS latest_date,
       (SELECT arg_max(g, d) FROM graded WHERE graded.id = l.id) AS latest_grade
FROM linked l JOIN ranked r ON r.b.id = l.id AND r.rn = 1 LEFT JOIN visits v ON v.camis = l.camis
WHERE l.id IS NOT NULL GROUP BY l.id
