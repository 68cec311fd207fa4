-- Feed rows read and rows written for each star table.
SELECT table_name, CAST((SELECT count(*) FROM sales_feed) AS BIGINT) AS rows_read, CAST(row_count AS BIGINT) AS rows_written FROM (
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM sales_feed
UNION ALL SELECT 'dim_customer', count(DISTINCT lower(trim(customer_email, ' '))) + max(CASE WHEN customer_email IS NULL THEN 1 ELSE 0 END) FROM sales_feed
UNION ALL SELECT 'dim_seller', count(DISTINCT lower(trim(seller_email, ' '))) + max(CASE WHEN seller_email IS NULL THEN 1 ELSE 0 END) FROM sales_feed
UNION ALL SELECT 'dim_supplier', count(DISTINCT lower(trim(supplier_email, ' '))) + max(CASE WHEN supplier_email IS NULL THEN 1 ELSE 0 END) FROM sales_feed
UNION ALL SELECT 'dim_store', count(DISTINCT lower(trim(store_email, ' '))) + max(CASE WHEN store_email IS NULL THEN 1 ELSE 0 END) FROM sales_feed
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM (SELECT DISTINCT trim(product_name, ' '), trim(product_brand, ' ') FROM sales_feed)) FROM (SELECT 1))
