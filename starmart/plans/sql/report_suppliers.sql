-- The supplier mart: supplier sales, country totals and a revenue rank.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
du AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM dim_supplier) WHERE rn = 1),
sup AS (SELECT u.email, u.supplier_name, u.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(p.price) > 0 THEN (sign(sum(p.price)) * (((abs(sum(p.price)) * 100)::HUGEINT * 20000 + count(p.price)) // (2 * count(p.price))))::DOUBLE / 1e6 END AS avg_product_price FROM fact_sales f LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand LEFT JOIN du u ON f.supplier_email = u.email GROUP BY u.email, u.supplier_name, u.country),
scs AS (SELECT u.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS country_total_revenue, count(*) AS country_sales_count FROM fact_sales f LEFT JOIN du u ON f.supplier_email = u.email GROUP BY u.country)
SELECT s.country, s.email, s.supplier_name, s.total_revenue, s.sales_count, s.avg_product_price,
       c.country_total_revenue, c.country_sales_count,
       CAST(row_number() OVER (ORDER BY s.total_revenue DESC NULLS LAST, s.email ASC NULLS LAST, s.supplier_name ASC NULLS LAST, s.country ASC NULLS LAST) AS BIGINT) AS supplier_revenue_rank
FROM sup s LEFT JOIN scs c ON s.country = c.country
