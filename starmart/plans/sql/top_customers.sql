-- The ten customers who spent the most (rank order of the customer mart).
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1),
cus AS (SELECT d.email, d.first_name, d.last_name, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_spent, count(*) AS orders_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email GROUP BY d.email, d.first_name, d.last_name, d.country)
SELECT first_name, last_name, country, total_spent, orders_count, avg_check FROM cus
ORDER BY total_spent DESC NULLS LAST, email ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, country ASC NULLS LAST LIMIT 10
