-- Per matched customer country: distinct fact emails, revenue and average order value.
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1),
ccs AS (SELECT d.country, count(DISTINCT f.customer_email) AS country_unique_customers, CAST(sum(f.sale_total_price) AS DOUBLE) AS country_total_revenue, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS country_avg_order_value FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email GROUP BY d.country)
SELECT * FROM ccs
