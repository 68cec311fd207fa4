-- Each sale with the matched customer's email, first_name, last_name and country.
WITH dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1)
SELECT f.*, d.email, d.first_name, d.last_name, d.country
FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email
