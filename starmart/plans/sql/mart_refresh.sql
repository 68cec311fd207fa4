-- Rows and revenue total of each mart after a refresh (a rerun leaves what one run leaves).
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
dc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST, pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn FROM dim_customer) WHERE rn = 1),
ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1),
du AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM dim_supplier) WHERE rn = 1),
ps AS (SELECT f.product_name, d.brand, d.category, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand GROUP BY f.product_name, d.brand, d.category),
cus AS (SELECT d.email, d.first_name, d.last_name, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_spent, count(*) AS orders_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN dc d ON f.customer_email = d.email GROUP BY d.email, d.first_name, d.last_name, d.country),
ms AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, strftime(min(sale_date), '%Y-%m') AS period, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(sale_total_price) > 0 THEN (sign(sum(sale_total_price)) * (((abs(sum(sale_total_price)) * 100)::HUGEINT * 20000 + count(sale_total_price)) // (2 * count(sale_total_price))))::DOUBLE / 1e6 END AS avg_order_value, CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold, 'month' AS period_type FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2),
ss AS (SELECT d.email, d.store_name, d.city, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check FROM fact_sales f LEFT JOIN ds d ON f.store_email = d.email GROUP BY d.email, d.store_name, d.city, d.country),
sup AS (SELECT u.email, u.supplier_name, u.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(p.price) > 0 THEN (sign(sum(p.price)) * (((abs(sum(p.price)) * 100)::HUGEINT * 20000 + count(p.price)) // (2 * count(p.price))))::DOUBLE / 1e6 END AS avg_product_price FROM fact_sales f LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand LEFT JOIN du u ON f.supplier_email = u.email GROUP BY u.email, u.supplier_name, u.country)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, revenue_total FROM (
SELECT 'report_products' AS table_name, count(*) AS row_count, CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue_total FROM ps
UNION ALL SELECT 'report_customers', count(*), CAST(sum(CAST(total_spent AS DECIMAL(38,2))) AS DOUBLE) FROM cus
UNION ALL SELECT 'report_time', count(*), CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) FROM ms
UNION ALL SELECT 'report_stores', count(*), CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) FROM ss
UNION ALL SELECT 'report_suppliers', count(*), CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) FROM sup
UNION ALL SELECT 'report_quality', count(*), CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) FROM ps)
