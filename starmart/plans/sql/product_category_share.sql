-- Each product group's share of its category's revenue.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
ps AS (SELECT f.product_name, d.brand, d.category, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand GROUP BY f.product_name, d.brand, d.category),
cs AS (SELECT d.category, CAST(sum(f.sale_total_price) AS DOUBLE) AS category_total_revenue FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand GROUP BY d.category)
SELECT ps.product_name, ps.brand, ps.category, ps.total_revenue, cs.category_total_revenue,
       CASE WHEN cs.category_total_revenue <> 0 THEN ps.total_revenue / cs.category_total_revenue END AS revenue_share
FROM ps LEFT JOIN cs ON ps.category = cs.category
