-- Per fact reference: sales with a NULL key, sales whose key has no dimension row, and such keys.
SELECT 'customer' AS reference, CAST(count_if(f.customer_email IS NULL) AS BIGINT) AS null_rows, CAST(count_if(NOT (f.customer_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.email = f.customer_email)) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CASE WHEN NOT (f.customer_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.email = f.customer_email) THEN f.customer_email END) AS BIGINT) AS orphan_keys FROM fact_sales f
UNION ALL SELECT 'seller' AS reference, CAST(count_if(f.seller_email IS NULL) AS BIGINT) AS null_rows, CAST(count_if(NOT (f.seller_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.email = f.seller_email)) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CASE WHEN NOT (f.seller_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.email = f.seller_email) THEN f.seller_email END) AS BIGINT) AS orphan_keys FROM fact_sales f
UNION ALL SELECT 'store' AS reference, CAST(count_if(f.store_email IS NULL) AS BIGINT) AS null_rows, CAST(count_if(NOT (f.store_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.email = f.store_email)) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CASE WHEN NOT (f.store_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.email = f.store_email) THEN f.store_email END) AS BIGINT) AS orphan_keys FROM fact_sales f
UNION ALL SELECT 'supplier' AS reference, CAST(count_if(f.supplier_email IS NULL) AS BIGINT) AS null_rows, CAST(count_if(NOT (f.supplier_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.email = f.supplier_email)) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CASE WHEN NOT (f.supplier_email IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.email = f.supplier_email) THEN f.supplier_email END) AS BIGINT) AS orphan_keys FROM fact_sales f
UNION ALL SELECT 'product' AS reference, CAST(count_if(f.product_name IS NULL OR f.product_brand IS NULL) AS BIGINT) AS null_rows, CAST(count_if(NOT (f.product_name IS NULL OR f.product_brand IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_name = f.product_name AND d.brand = f.product_brand)) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT CASE WHEN NOT (f.product_name IS NULL OR f.product_brand IS NULL) AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_name = f.product_name AND d.brand = f.product_brand) THEN f.product_name || chr(1) || f.product_brand END) AS BIGINT) AS orphan_keys FROM fact_sales f
