-- Monthly revenue per matched category with change against the category's previous month with sales.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
m AS (SELECT d.category, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
             CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold
      FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand
      WHERE f.sale_date IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT *, lag(total_revenue) OVER (PARTITION BY category ORDER BY year, month) AS previous_period_revenue FROM m)
SELECT *, CASE WHEN previous_period_revenue <> 0 THEN (total_revenue - previous_period_revenue) / previous_period_revenue * 100 END AS revenue_pct_diff_vs_previous_period FROM t
