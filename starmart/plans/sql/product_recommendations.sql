-- The five other products whose buyers overlap most with each product's own.
WITH bought AS (
    SELECT DISTINCT product_name, product_brand, customer_email
    FROM fact_sales
    WHERE product_name IS NOT NULL AND product_brand IS NOT NULL AND customer_email IS NOT NULL
), sizes AS (
    SELECT product_name, product_brand, count(*) AS buyers FROM bought GROUP BY ALL
), pairs AS (
    SELECT a.product_name, a.product_brand, b.product_name AS recommended_name, b.product_brand AS recommended_brand, count(*) AS common_buyers
    FROM bought a JOIN bought b USING (customer_email)
    WHERE (a.product_name, a.product_brand) <> (b.product_name, b.product_brand)
    GROUP BY ALL
), scored AS (
    SELECT p.*, common_buyers / (s.buyers + r.buyers - common_buyers)::DOUBLE AS similarity
    FROM pairs p
    JOIN sizes s ON s.product_name = p.product_name AND s.product_brand = p.product_brand
    JOIN sizes r ON r.product_name = recommended_name AND r.product_brand = recommended_brand
)
SELECT product_name, product_brand,
       row_number() OVER (PARTITION BY product_name, product_brand ORDER BY similarity DESC, recommended_name, recommended_brand)::INT AS recommendation_rank,
       recommended_name, recommended_brand, common_buyers, similarity
FROM scored
QUALIFY recommendation_rank <= 5
