-- The ten products (stored name and brand) with the most units.
SELECT CAST(row_number() OVER (ORDER BY u DESC NULLS LAST, product_name ASC NULLS LAST, product_brand ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, product_brand, u AS total_units_sold
FROM (SELECT product_name, product_brand, CAST(sum(sale_quantity) AS BIGINT) AS u FROM fact_sales GROUP BY 1, 2)
ORDER BY rank LIMIT 10
