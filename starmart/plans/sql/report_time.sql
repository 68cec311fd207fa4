-- The time mart: months with yearly totals and change against the previous month with sales.
WITH ms AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, strftime(min(sale_date), '%Y-%m') AS period, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(sale_total_price) > 0 THEN (sign(sum(sale_total_price)) * (((abs(sum(sale_total_price)) * 100)::HUGEINT * 20000 + count(sale_total_price)) // (2 * count(sale_total_price))))::DOUBLE / 1e6 END AS avg_order_value, CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold, 'month' AS period_type FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2),
ys AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(sale_total_price) AS DOUBLE) AS year_total_revenue, count(*) AS year_sales_count, CASE WHEN count(sale_total_price) > 0 THEN (sign(sum(sale_total_price)) * (((abs(sum(sale_total_price)) * 100)::HUGEINT * 20000 + count(sale_total_price)) // (2 * count(sale_total_price))))::DOUBLE / 1e6 END AS year_avg_order_value FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1),
t AS (SELECT m.*, y.year_total_revenue, y.year_sales_count, y.year_avg_order_value,
             lag(m.total_revenue) OVER (ORDER BY m.year, m.month) AS previous_period_revenue
      FROM ms m LEFT JOIN ys y ON m.year = y.year)
SELECT *, total_revenue - previous_period_revenue AS revenue_diff_vs_previous_period,
       CASE WHEN previous_period_revenue <> 0 THEN (total_revenue - previous_period_revenue) / previous_period_revenue * 100 END AS revenue_pct_diff_vs_previous_period
FROM t
