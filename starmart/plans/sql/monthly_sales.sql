-- Per calendar month with dated sales: revenue, count, mean, units.
WITH ms AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, strftime(min(sale_date), '%Y-%m') AS period, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(sale_total_price) > 0 THEN (sign(sum(sale_total_price)) * (((abs(sum(sale_total_price)) * 100)::HUGEINT * 20000 + count(sale_total_price)) // (2 * count(sale_total_price))))::DOUBLE / 1e6 END AS avg_order_value, CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold, 'month' AS period_type FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM ms
