-- Per matched store city and country: revenue, count and average check.
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1),
sl AS (SELECT d.city, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS location_total_revenue, count(*) AS location_sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS location_avg_check FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email GROUP BY d.city, d.country)
SELECT * FROM sl
