-- The store mart: store sales, city-and-country totals and a revenue rank.
WITH ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1),
ss AS (SELECT d.email, d.store_name, d.city, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email GROUP BY d.email, d.store_name, d.city, d.country),
sl AS (SELECT d.city, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS location_total_revenue, count(*) AS location_sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS location_avg_check FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email GROUP BY d.city, d.country)
SELECT s.city, s.country, s.email, s.store_name, s.total_revenue, s.sales_count, s.avg_check,
       l.location_total_revenue, l.location_sales_count, l.location_avg_check,
       CAST(row_number() OVER (ORDER BY s.total_revenue DESC NULLS LAST, s.email ASC NULLS LAST, s.store_name ASC NULLS LAST, s.city ASC NULLS LAST, s.country ASC NULLS LAST) AS BIGINT) AS store_revenue_rank
FROM ss s LEFT JOIN sl l ON s.city = l.city AND s.country = l.country
