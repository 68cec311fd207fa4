-- Revenue, units, count and distinct buyers by customer pet type and product pet category.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1)
SELECT c.pet_type, p.pet_category, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, count(*) AS sales_count, count(DISTINCT f.customer_email) AS buyers
FROM fact_sales f LEFT JOIN dc c ON f.customer_email = c.email LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand
GROUP BY 1, 2
