-- The five best-selling product groups by units within each calendar year.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
y AS (SELECT CAST(year(f.sale_date) AS INTEGER) AS year, f.product_name, d.brand, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
      FROM fact_sales f LEFT JOIN dp d ON f.product_name = d.product_name AND f.product_brand = d.brand
      WHERE f.sale_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_units_sold DESC NULLS LAST, product_name ASC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS year_rank FROM y)
SELECT year, year_rank, product_name, brand, total_units_sold, total_revenue FROM r WHERE year_rank <= 5
