-- Revenue, count and units by matched supplier country and matched store country.
WITH du AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM dim_supplier) WHERE rn = 1),
ds AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_name ASC NULLS LAST, location ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn FROM dim_store) WHERE rn = 1)
SELECT u.country AS supplier_country, s.country AS store_country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS sales_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_units_sold
FROM fact_sales f LEFT JOIN du u ON f.supplier_email = u.email LEFT JOIN ds s ON f.store_email = s.email
GROUP BY 1, 2
