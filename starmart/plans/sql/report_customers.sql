-- The customer mart: customer sales, country totals and a spending rank.
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1),
cus AS (SELECT d.email, d.first_name, d.last_name, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_spent, count(*) AS orders_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email GROUP BY d.email, d.first_name, d.last_name, d.country),
ccs AS (SELECT d.country, count(DISTINCT f.customer_email) AS country_unique_customers, CAST(sum(f.sale_total_price) AS DOUBLE) AS country_total_revenue, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS country_avg_order_value FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email GROUP BY d.country)
SELECT u.country, u.email, u.first_name, u.last_name, u.total_spent, u.orders_count, u.avg_check,
       c.country_unique_customers, c.country_total_revenue, c.country_avg_order_value,
       CAST(row_number() OVER (ORDER BY u.total_spent DESC NULLS LAST, u.email ASC NULLS LAST, u.first_name ASC NULLS LAST, u.last_name ASC NULLS LAST, u.country ASC NULLS LAST) AS BIGINT) AS customer_spending_rank
FROM cus u LEFT JOIN ccs c ON u.country = c.country
