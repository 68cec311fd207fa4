-- Product sales with the product's rating and reviews (NULL-unsafe three-column join).
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
ps AS (SELECT f.product_name, d.brand, d.category, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand GROUP BY f.product_name, d.brand, d.category),
pr AS (SELECT product_name, brand, category, CAST(rating AS DOUBLE) AS avg_rating, CAST(reviews AS BIGINT) AS reviews_count FROM dp),
rps AS (SELECT ps.*, pr.avg_rating, pr.reviews_count FROM ps LEFT JOIN pr ON ps.product_name = pr.product_name AND ps.brand = pr.brand AND ps.category = pr.category)
SELECT * FROM rps
