-- Per matched supplier country: revenue and sale count.
WITH du AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM dim_supplier) WHERE rn = 1),
scs AS (SELECT u.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS country_total_revenue, count(*) AS country_sales_count FROM fact_sales f LEFT JOIN du u ON f.supplier_email = u.email GROUP BY u.country)
SELECT * FROM scs
