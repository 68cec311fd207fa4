-- Monthly revenue per matched store with change against the store's previous month with sales.
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1),
m AS (SELECT s.email AS store_email, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
      FROM fact_sales f LEFT JOIN ds s ON f.store_email = s.email WHERE f.sale_date IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT *, lag(total_revenue) OVER (PARTITION BY store_email ORDER BY year, month) AS previous_period_revenue FROM m)
SELECT *, total_revenue - previous_period_revenue AS revenue_diff_vs_previous_period FROM t
