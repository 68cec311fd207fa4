-- The five stores with the highest revenue (rank order of the store mart).
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1),
ss AS (SELECT d.email, d.store_name, d.city, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email GROUP BY d.email, d.store_name, d.city, d.country)
SELECT store_name, city, country, total_revenue, avg_check FROM ss
ORDER BY total_revenue DESC NULLS LAST, email ASC NULLS LAST, store_name ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST LIMIT 5
