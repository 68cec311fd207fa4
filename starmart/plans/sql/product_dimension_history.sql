-- Versions of every product: one state per date, a version wherever the state differs from the date before.
WITH c AS (
  SELECT id, trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category, trim(product_brand, ' ') AS brand,
         product_price AS price, product_weight AS weight, trim(product_color, ' ') AS color, trim(product_size, ' ') AS size,
         trim(product_material, ' ') AS material, product_rating AS rating, product_reviews AS reviews,
         trim(pet_category, ' ') AS pet_category,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM sales_feed),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand, day ORDER BY id ASC NULLS LAST, category ASC NULLS LAST,
         price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST,
         rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM c WHERE day IS NOT NULL) WHERE rn = 1),
v AS (
  SELECT *, row(category, price, weight, color, size, material, rating, reviews, pet_category)::VARCHAR AS state FROM s),
w AS (
  SELECT *, lag(state) OVER (PARTITION BY product_name, brand ORDER BY day) AS before FROM v)
SELECT product_name, category, brand, price, weight, color, size, material, rating, reviews, pet_category, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY product_name, brand ORDER BY day) - 1 AS DATE) AS valid_to
FROM w WHERE before IS DISTINCT FROM state
