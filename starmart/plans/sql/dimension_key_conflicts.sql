-- Per dimension: distinct cleaned keys and keys whose rows give two or more distinct cleaned tuples.
SELECT 'customer' AS dimension, count(*) AS keys, count_if(tuples > 1) AS conflicting_keys FROM (SELECT email, count(*) AS tuples FROM (SELECT DISTINCT * FROM (SELECT trim(customer_first_name, ' ') AS first_name, trim(customer_last_name, ' ') AS last_name, customer_age AS age, lower(trim(customer_email, ' ')) AS email, trim(customer_country, ' ') AS country, trim(customer_postal_code, ' ') AS postal_code, lower(trim(customer_pet_type, ' ')) AS pet_type, trim(customer_pet_name, ' ') AS pet_name, trim(customer_pet_breed, ' ') AS pet_breed FROM sales_feed)) GROUP BY email)
UNION ALL SELECT 'seller' AS dimension, count(*) AS keys, count_if(tuples > 1) AS conflicting_keys FROM (SELECT email, count(*) AS tuples FROM (SELECT DISTINCT * FROM (SELECT trim(seller_first_name, ' ') AS first_name, trim(seller_last_name, ' ') AS last_name, lower(trim(seller_email, ' ')) AS email, trim(seller_country, ' ') AS country, trim(seller_postal_code, ' ') AS postal_code FROM sales_feed)) GROUP BY email)
UNION ALL SELECT 'supplier' AS dimension, count(*) AS keys, count_if(tuples > 1) AS conflicting_keys FROM (SELECT email, count(*) AS tuples FROM (SELECT DISTINCT * FROM (SELECT trim(supplier_name, ' ') AS supplier_name, trim(supplier_contact, ' ') AS contact_name, lower(trim(supplier_email, ' ')) AS email, trim(supplier_phone, ' ') AS phone, trim(supplier_address, ' ') AS address, trim(supplier_city, ' ') AS city, trim(supplier_country, ' ') AS country FROM sales_feed)) GROUP BY email)
UNION ALL SELECT 'store' AS dimension, count(*) AS keys, count_if(tuples > 1) AS conflicting_keys FROM (SELECT email, count(*) AS tuples FROM (SELECT DISTINCT * FROM (SELECT trim(store_name, ' ') AS store_name, trim(store_location, ' ') AS location, trim(store_city, ' ') AS city, trim(store_state, ' ') AS state, trim(store_country, ' ') AS country, trim(store_phone, ' ') AS phone, lower(trim(store_email, ' ')) AS email FROM sales_feed)) GROUP BY email)
UNION ALL SELECT 'product' AS dimension, count(*) AS keys, count_if(tuples > 1) AS conflicting_keys FROM (SELECT product_name, brand, count(*) AS tuples FROM (SELECT DISTINCT * FROM (SELECT trim(product_name, ' ') AS product_name, trim(product_category, ' ') AS category, trim(product_brand, ' ') AS brand, product_price AS price, product_weight AS weight, trim(product_color, ' ') AS color, trim(product_size, ' ') AS size, trim(product_material, ' ') AS material, product_rating AS rating, product_reviews AS reviews, trim(pet_category, ' ') AS pet_category FROM sales_feed)) GROUP BY product_name, brand)
