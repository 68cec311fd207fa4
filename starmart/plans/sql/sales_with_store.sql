-- Each sale with the matched store's email, store_name, city and country.
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1)
SELECT f.*, d.email, d.store_name, d.city, d.country
FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email
