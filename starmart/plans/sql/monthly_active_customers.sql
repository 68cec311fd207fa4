-- Per month with dated sales: distinct buying customers and first-time buyers.
WITH s AS (SELECT customer_email, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month FROM fact_sales WHERE sale_date IS NOT NULL),
f AS (SELECT customer_email, min(year * 12 + month) AS first_ym FROM s WHERE customer_email IS NOT NULL GROUP BY 1)
SELECT s.year, s.month, count(DISTINCT s.customer_email) AS active_customers,
       count(DISTINCT CASE WHEN s.year * 12 + s.month = f.first_ym THEN s.customer_email END) AS new_customers
FROM s LEFT JOIN f USING (customer_email) GROUP BY 1, 2
