-- Per matched customer country: customers with sales, repeat customers (two or more sales), their share and sales.
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1),
per AS (SELECT customer_email, count(*) AS n FROM fact_sales WHERE customer_email IS NOT NULL GROUP BY customer_email)
SELECT d.country AS customer_country, count(*) AS customers, count(*) FILTER (WHERE p.n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE p.n >= 2) AS DOUBLE) / count(*) AS repeat_customer_share,
       CAST(sum(p.n) AS BIGINT) AS sales_count, CAST(sum(CASE WHEN p.n >= 2 THEN p.n ELSE 0 END) AS BIGINT) AS repeat_sales_count
FROM per p LEFT JOIN dc d ON p.customer_email = d.email
GROUP BY d.country
