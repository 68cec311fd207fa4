-- One cleaned row per (trimmed name, trimmed brand), case-sensitive; survivor: lowest id, then cleaned columns.
WITH c AS (
  SELECT id, trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category, trim(product_brand, ' ') AS brand,
         product_price AS price, product_weight AS weight, trim(product_color, ' ') AS color, trim(product_size, ' ') AS size,
         trim(product_material, ' ') AS material, product_rating AS rating, product_reviews AS reviews,
         trim(pet_category, ' ') AS pet_category
  FROM sales_feed)
SELECT product_name, category, brand, price, weight, color, size, material, rating, reviews, pet_category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY id ASC NULLS LAST, product_name ASC NULLS LAST,
         category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST,
         size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
