-- Per matched seller: revenue, count, average check and a revenue rank.
WITH dl AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST) AS rn FROM dim_seller) WHERE rn = 1),
s AS (SELECT d.email, d.first_name, d.last_name, d.country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CASE WHEN count(f.sale_total_price) > 0 THEN (sign(sum(f.sale_total_price)) * (((abs(sum(f.sale_total_price)) * 100)::HUGEINT * 20000 + count(f.sale_total_price)) // (2 * count(f.sale_total_price))))::DOUBLE / 1e6 END AS avg_check
      FROM fact_sales f LEFT JOIN dl d ON f.seller_email = d.email GROUP BY d.email, d.first_name, d.last_name, d.country)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, email ASC NULLS LAST) AS BIGINT) AS seller_revenue_rank FROM s
