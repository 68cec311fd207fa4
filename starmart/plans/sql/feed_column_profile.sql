-- Per feed column: NULLs, blank and padded text values, distinct non-NULL values.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST(blank_count AS BIGINT) AS blank_count, CAST(padded_count AS BIGINT) AS padded_count, CAST(distinct_count AS BIGINT) AS distinct_count FROM (
SELECT 'id' AS column_name, count(*) - count(id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT id) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_first_name' AS column_name, count(*) - count(customer_first_name) AS null_count, count_if(trim(customer_first_name, ' ') = '') AS blank_count, count_if(starts_with(customer_first_name, ' ') OR ends_with(customer_first_name, ' ')) AS padded_count, count(DISTINCT customer_first_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_last_name' AS column_name, count(*) - count(customer_last_name) AS null_count, count_if(trim(customer_last_name, ' ') = '') AS blank_count, count_if(starts_with(customer_last_name, ' ') OR ends_with(customer_last_name, ' ')) AS padded_count, count(DISTINCT customer_last_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_age' AS column_name, count(*) - count(customer_age) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT customer_age) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_email' AS column_name, count(*) - count(customer_email) AS null_count, count_if(trim(customer_email, ' ') = '') AS blank_count, count_if(starts_with(customer_email, ' ') OR ends_with(customer_email, ' ')) AS padded_count, count(DISTINCT customer_email) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_country' AS column_name, count(*) - count(customer_country) AS null_count, count_if(trim(customer_country, ' ') = '') AS blank_count, count_if(starts_with(customer_country, ' ') OR ends_with(customer_country, ' ')) AS padded_count, count(DISTINCT customer_country) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_postal_code' AS column_name, count(*) - count(customer_postal_code) AS null_count, count_if(trim(customer_postal_code, ' ') = '') AS blank_count, count_if(starts_with(customer_postal_code, ' ') OR ends_with(customer_postal_code, ' ')) AS padded_count, count(DISTINCT customer_postal_code) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_pet_type' AS column_name, count(*) - count(customer_pet_type) AS null_count, count_if(trim(customer_pet_type, ' ') = '') AS blank_count, count_if(starts_with(customer_pet_type, ' ') OR ends_with(customer_pet_type, ' ')) AS padded_count, count(DISTINCT customer_pet_type) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_pet_name' AS column_name, count(*) - count(customer_pet_name) AS null_count, count_if(trim(customer_pet_name, ' ') = '') AS blank_count, count_if(starts_with(customer_pet_name, ' ') OR ends_with(customer_pet_name, ' ')) AS padded_count, count(DISTINCT customer_pet_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'customer_pet_breed' AS column_name, count(*) - count(customer_pet_breed) AS null_count, count_if(trim(customer_pet_breed, ' ') = '') AS blank_count, count_if(starts_with(customer_pet_breed, ' ') OR ends_with(customer_pet_breed, ' ')) AS padded_count, count(DISTINCT customer_pet_breed) AS distinct_count FROM sales_feed
UNION ALL SELECT 'seller_first_name' AS column_name, count(*) - count(seller_first_name) AS null_count, count_if(trim(seller_first_name, ' ') = '') AS blank_count, count_if(starts_with(seller_first_name, ' ') OR ends_with(seller_first_name, ' ')) AS padded_count, count(DISTINCT seller_first_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'seller_last_name' AS column_name, count(*) - count(seller_last_name) AS null_count, count_if(trim(seller_last_name, ' ') = '') AS blank_count, count_if(starts_with(seller_last_name, ' ') OR ends_with(seller_last_name, ' ')) AS padded_count, count(DISTINCT seller_last_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'seller_email' AS column_name, count(*) - count(seller_email) AS null_count, count_if(trim(seller_email, ' ') = '') AS blank_count, count_if(starts_with(seller_email, ' ') OR ends_with(seller_email, ' ')) AS padded_count, count(DISTINCT seller_email) AS distinct_count FROM sales_feed
UNION ALL SELECT 'seller_country' AS column_name, count(*) - count(seller_country) AS null_count, count_if(trim(seller_country, ' ') = '') AS blank_count, count_if(starts_with(seller_country, ' ') OR ends_with(seller_country, ' ')) AS padded_count, count(DISTINCT seller_country) AS distinct_count FROM sales_feed
UNION ALL SELECT 'seller_postal_code' AS column_name, count(*) - count(seller_postal_code) AS null_count, count_if(trim(seller_postal_code, ' ') = '') AS blank_count, count_if(starts_with(seller_postal_code, ' ') OR ends_with(seller_postal_code, ' ')) AS padded_count, count(DISTINCT seller_postal_code) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_name' AS column_name, count(*) - count(product_name) AS null_count, count_if(trim(product_name, ' ') = '') AS blank_count, count_if(starts_with(product_name, ' ') OR ends_with(product_name, ' ')) AS padded_count, count(DISTINCT product_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_category' AS column_name, count(*) - count(product_category) AS null_count, count_if(trim(product_category, ' ') = '') AS blank_count, count_if(starts_with(product_category, ' ') OR ends_with(product_category, ' ')) AS padded_count, count(DISTINCT product_category) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_price' AS column_name, count(*) - count(product_price) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT product_price) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_quantity' AS column_name, count(*) - count(product_quantity) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT product_quantity) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_date' AS column_name, count(*) - count(sale_date) AS null_count, count_if(trim(sale_date, ' ') = '') AS blank_count, count_if(starts_with(sale_date, ' ') OR ends_with(sale_date, ' ')) AS padded_count, count(DISTINCT sale_date) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_customer_id' AS column_name, count(*) - count(sale_customer_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sale_customer_id) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_seller_id' AS column_name, count(*) - count(sale_seller_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sale_seller_id) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_product_id' AS column_name, count(*) - count(sale_product_id) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sale_product_id) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_quantity' AS column_name, count(*) - count(sale_quantity) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sale_quantity) AS distinct_count FROM sales_feed
UNION ALL SELECT 'sale_total_price' AS column_name, count(*) - count(sale_total_price) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT sale_total_price) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_name' AS column_name, count(*) - count(store_name) AS null_count, count_if(trim(store_name, ' ') = '') AS blank_count, count_if(starts_with(store_name, ' ') OR ends_with(store_name, ' ')) AS padded_count, count(DISTINCT store_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_location' AS column_name, count(*) - count(store_location) AS null_count, count_if(trim(store_location, ' ') = '') AS blank_count, count_if(starts_with(store_location, ' ') OR ends_with(store_location, ' ')) AS padded_count, count(DISTINCT store_location) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_city' AS column_name, count(*) - count(store_city) AS null_count, count_if(trim(store_city, ' ') = '') AS blank_count, count_if(starts_with(store_city, ' ') OR ends_with(store_city, ' ')) AS padded_count, count(DISTINCT store_city) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_state' AS column_name, count(*) - count(store_state) AS null_count, count_if(trim(store_state, ' ') = '') AS blank_count, count_if(starts_with(store_state, ' ') OR ends_with(store_state, ' ')) AS padded_count, count(DISTINCT store_state) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_country' AS column_name, count(*) - count(store_country) AS null_count, count_if(trim(store_country, ' ') = '') AS blank_count, count_if(starts_with(store_country, ' ') OR ends_with(store_country, ' ')) AS padded_count, count(DISTINCT store_country) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_phone' AS column_name, count(*) - count(store_phone) AS null_count, count_if(trim(store_phone, ' ') = '') AS blank_count, count_if(starts_with(store_phone, ' ') OR ends_with(store_phone, ' ')) AS padded_count, count(DISTINCT store_phone) AS distinct_count FROM sales_feed
UNION ALL SELECT 'store_email' AS column_name, count(*) - count(store_email) AS null_count, count_if(trim(store_email, ' ') = '') AS blank_count, count_if(starts_with(store_email, ' ') OR ends_with(store_email, ' ')) AS padded_count, count(DISTINCT store_email) AS distinct_count FROM sales_feed
UNION ALL SELECT 'pet_category' AS column_name, count(*) - count(pet_category) AS null_count, count_if(trim(pet_category, ' ') = '') AS blank_count, count_if(starts_with(pet_category, ' ') OR ends_with(pet_category, ' ')) AS padded_count, count(DISTINCT pet_category) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_weight' AS column_name, count(*) - count(product_weight) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT product_weight) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_color' AS column_name, count(*) - count(product_color) AS null_count, count_if(trim(product_color, ' ') = '') AS blank_count, count_if(starts_with(product_color, ' ') OR ends_with(product_color, ' ')) AS padded_count, count(DISTINCT product_color) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_size' AS column_name, count(*) - count(product_size) AS null_count, count_if(trim(product_size, ' ') = '') AS blank_count, count_if(starts_with(product_size, ' ') OR ends_with(product_size, ' ')) AS padded_count, count(DISTINCT product_size) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_brand' AS column_name, count(*) - count(product_brand) AS null_count, count_if(trim(product_brand, ' ') = '') AS blank_count, count_if(starts_with(product_brand, ' ') OR ends_with(product_brand, ' ')) AS padded_count, count(DISTINCT product_brand) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_material' AS column_name, count(*) - count(product_material) AS null_count, count_if(trim(product_material, ' ') = '') AS blank_count, count_if(starts_with(product_material, ' ') OR ends_with(product_material, ' ')) AS padded_count, count(DISTINCT product_material) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_description' AS column_name, count(*) - count(product_description) AS null_count, count_if(trim(product_description, ' ') = '') AS blank_count, count_if(starts_with(product_description, ' ') OR ends_with(product_description, ' ')) AS padded_count, count(DISTINCT product_description) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_rating' AS column_name, count(*) - count(product_rating) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT product_rating) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_reviews' AS column_name, count(*) - count(product_reviews) AS null_count, 0 AS blank_count, 0 AS padded_count, count(DISTINCT product_reviews) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_release_date' AS column_name, count(*) - count(product_release_date) AS null_count, count_if(trim(product_release_date, ' ') = '') AS blank_count, count_if(starts_with(product_release_date, ' ') OR ends_with(product_release_date, ' ')) AS padded_count, count(DISTINCT product_release_date) AS distinct_count FROM sales_feed
UNION ALL SELECT 'product_expiry_date' AS column_name, count(*) - count(product_expiry_date) AS null_count, count_if(trim(product_expiry_date, ' ') = '') AS blank_count, count_if(starts_with(product_expiry_date, ' ') OR ends_with(product_expiry_date, ' ')) AS padded_count, count(DISTINCT product_expiry_date) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_name' AS column_name, count(*) - count(supplier_name) AS null_count, count_if(trim(supplier_name, ' ') = '') AS blank_count, count_if(starts_with(supplier_name, ' ') OR ends_with(supplier_name, ' ')) AS padded_count, count(DISTINCT supplier_name) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_contact' AS column_name, count(*) - count(supplier_contact) AS null_count, count_if(trim(supplier_contact, ' ') = '') AS blank_count, count_if(starts_with(supplier_contact, ' ') OR ends_with(supplier_contact, ' ')) AS padded_count, count(DISTINCT supplier_contact) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_email' AS column_name, count(*) - count(supplier_email) AS null_count, count_if(trim(supplier_email, ' ') = '') AS blank_count, count_if(starts_with(supplier_email, ' ') OR ends_with(supplier_email, ' ')) AS padded_count, count(DISTINCT supplier_email) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_phone' AS column_name, count(*) - count(supplier_phone) AS null_count, count_if(trim(supplier_phone, ' ') = '') AS blank_count, count_if(starts_with(supplier_phone, ' ') OR ends_with(supplier_phone, ' ')) AS padded_count, count(DISTINCT supplier_phone) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_address' AS column_name, count(*) - count(supplier_address) AS null_count, count_if(trim(supplier_address, ' ') = '') AS blank_count, count_if(starts_with(supplier_address, ' ') OR ends_with(supplier_address, ' ')) AS padded_count, count(DISTINCT supplier_address) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_city' AS column_name, count(*) - count(supplier_city) AS null_count, count_if(trim(supplier_city, ' ') = '') AS blank_count, count_if(starts_with(supplier_city, ' ') OR ends_with(supplier_city, ' ')) AS padded_count, count(DISTINCT supplier_city) AS distinct_count FROM sales_feed
UNION ALL SELECT 'supplier_country' AS column_name, count(*) - count(supplier_country) AS null_count, count_if(trim(supplier_country, ' ') = '') AS blank_count, count_if(starts_with(supplier_country, ' ') OR ends_with(supplier_country, ' ')) AS padded_count, count(DISTINCT supplier_country) AS distinct_count FROM sales_feed
)
