-- Each sale with the matched product's price, then the matched supplier's email, name and country.
WITH dp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST, weight ASC NULLS LAST, color ASC NULLS LAST, size ASC NULLS LAST, material ASC NULLS LAST, rating ASC NULLS LAST, reviews ASC NULLS LAST, pet_category ASC NULLS LAST) AS rn FROM dim_product) WHERE rn = 1),
du AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM dim_supplier) WHERE rn = 1)
SELECT f.*, p.price, u.email, u.supplier_name, u.country
FROM fact_sales f LEFT JOIN dp p ON f.product_name = p.product_name AND f.product_brand = p.brand
LEFT JOIN du u ON f.supplier_email = u.email
