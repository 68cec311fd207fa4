-- Revenue, units and sale count per matched product category.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
cs AS (SELECT d.category, CAST(sum(f.sale_total_price) AS DOUBLE) AS category_total_revenue, CAST(sum(f.sale_quantity) AS BIGINT) AS category_total_units_sold, count(*) AS category_sales_count FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand GROUP BY d.category)
SELECT * FROM cs
