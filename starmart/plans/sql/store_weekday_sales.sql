-- Revenue, count and units by matched store country and ISO weekday (1 = Monday); dated rows.
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1)
SELECT s.country AS store_country, CAST(isodow(f.sale_date) AS INTEGER) AS weekday, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold
FROM fact_sales f LEFT JOIN ds s ON f.store_email = s.email
WHERE f.sale_date IS NOT NULL
GROUP BY 1, 2
