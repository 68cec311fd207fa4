-- Units, revenue and count by whole-star rating band of the matched product.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1)
SELECT CAST(floor(p.rating) AS INTEGER) AS band, count(DISTINCT CASE WHEN p.brand IS NOT NULL THEN {'n': p.product_name, 'b': p.brand} END) AS products,
       count(*) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand
GROUP BY 1
