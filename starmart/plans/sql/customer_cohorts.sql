-- Per first-purchase month and months since it: active customers and their revenue.
WITH s AS (SELECT customer_email, year(sale_date) * 12 + month(sale_date) - 1 AS ym, sale_total_price FROM fact_sales
           WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_email, min(ym) AS first_ym FROM s GROUP BY 1)
SELECT printf('%04d-%02d', f.first_ym // 12, f.first_ym % 12 + 1) AS cohort, CAST(s.ym - f.first_ym AS INTEGER) AS months_since,
       count(DISTINCT s.customer_email) AS active_customers, CAST(sum(s.sale_total_price) AS DOUBLE) AS revenue
FROM s JOIN f USING (customer_email) GROUP BY 1, 2
