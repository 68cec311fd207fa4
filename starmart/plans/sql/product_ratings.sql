-- Stored rating and review count of each product (dimension cut to one row per key).
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
pr AS (SELECT product_name, brand, category, CAST(rating AS DOUBLE) AS avg_rating, CAST(reviews AS BIGINT) AS reviews_count FROM dp)
SELECT * FROM pr
