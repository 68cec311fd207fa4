-- Per matched customer with dated sales: first and last sale, active months, orders, spend and average check.
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1)
SELECT d.email, d.first_name, d.last_name, d.country, min(f.sale_date) AS first_sale_date, max(f.sale_date) AS last_sale_date,
       count(DISTINCT {'y': year(f.sale_date), 'm': month(f.sale_date)}) AS active_months,
       count(*) AS orders_count, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_spent, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check
FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email
WHERE f.sale_date IS NOT NULL
GROUP BY d.email, d.first_name, d.last_name, d.country
