WITH active AS (
    SELECT DISTINCT customer_email
    FROM fact_sales
    WHERE sale_date > (SELECT max(sale_date) - INTERVAL 3 YEAR FROM fact_sales)
)
SELECT f.sale_date, a.customer_email, f.seller_email, f.product_name, f.product_brand, f.store_email, f.supplier_email,
       f.sale_quantity, f.sale_total_price
FROM fact_sales f LEFT JOIN active a ON f.customer_email = a.customer_email
