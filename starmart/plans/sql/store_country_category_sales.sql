-- Revenue, count and units by matched store country and matched product category.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1)
SELECT s.country AS store_country, p.category, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold
FROM fact_sales f LEFT JOIN ds s ON f.store_email = s.email LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand
GROUP BY 1, 2
