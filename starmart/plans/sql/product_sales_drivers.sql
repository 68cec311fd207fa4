-- Rank correlation of each product attribute with units sold; equal values share the mean of their places.
WITH d AS (
  SELECT * FROM dim_product
  QUALIFY row_number() OVER (PARTITION BY product_name, brand ORDER BY category NULLS LAST, price NULLS LAST, weight NULLS LAST, color NULLS LAST,
          size NULLS LAST, material NULLS LAST, rating NULLS LAST, reviews NULLS LAST, pet_category NULLS LAST) = 1),
u AS (
  SELECT product_name, product_brand AS brand, sum(sale_quantity) AS units FROM fact_sales GROUP BY ALL HAVING units IS NOT NULL),
p AS (
  SELECT a.attribute, a.value, units
  FROM d JOIN u USING (product_name, brand),
       LATERAL (VALUES ('price', price::DOUBLE), ('weight', weight::DOUBLE), ('rating', rating::DOUBLE), ('reviews', reviews::DOUBLE)) a(attribute, value)
  WHERE a.value IS NOT NULL),
r AS (
  SELECT attribute,
         rank() OVER (PARTITION BY attribute ORDER BY value) + (count(*) OVER (PARTITION BY attribute, value) - 1) / 2.0::DOUBLE AS x,
         rank() OVER (PARTITION BY attribute ORDER BY units) + (count(*) OVER (PARTITION BY attribute, units) - 1) / 2.0::DOUBLE AS y
  FROM p)
SELECT a.attribute, count(r.x) AS product_count, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (VALUES ('price'), ('weight'), ('rating'), ('reviews')) a(attribute) LEFT JOIN r USING (attribute)
GROUP BY a.attribute
