-- One cleaned row per feed row: strict M/d/yyyy date, trimmed lower-cased emails, trimmed product key.
SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
       lower(trim(customer_email, ' ')) AS customer_email,
       lower(trim(seller_email, ' ')) AS seller_email,
       trim(product_name, ' ') AS product_name,
       trim(product_brand, ' ') AS product_brand,
       lower(trim(store_email, ' ')) AS store_email,
       lower(trim(supplier_email, ' ')) AS supplier_email,
       sale_quantity, sale_total_price
FROM sales_feed
