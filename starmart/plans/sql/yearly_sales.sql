-- Per calendar year with dated sales: revenue, count and mean over the year's rows.
WITH ys AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(sale_total_price) AS DOUBLE) AS year_total_revenue, count(*) AS year_sales_count, CASE WHEN count(sale_total_price) > 0 THEN (sign(sum(sale_total_price)) * (((abs(sum(sale_total_price)) * 100)::HUGEINT * 20000 + count(sale_total_price)) // (2 * count(sale_total_price))))::DOUBLE / 1e6 END AS year_avg_order_value FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT * FROM ys
