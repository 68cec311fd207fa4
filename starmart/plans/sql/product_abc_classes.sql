-- Products by revenue, their running share of all positive revenue, and the class that follows from it.
WITH r AS (
  SELECT product_name, product_brand, sum(sale_total_price) AS revenue FROM fact_sales GROUP BY ALL),
o AS (
  SELECT *, greatest(coalesce(revenue, 0), 0) AS gain,
         row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST, product_brand ASC NULLS LAST) AS revenue_rank
  FROM r),
s AS (
  SELECT *, sum(gain) OVER (ORDER BY revenue_rank) AS running, sum(gain) OVER () AS total FROM o)
SELECT product_name, product_brand, revenue::DOUBLE AS total_revenue, revenue_rank,
       CASE WHEN total > 0 THEN running::DOUBLE / total::DOUBLE END AS running_share,
       CASE WHEN total <= 0 THEN 'C' WHEN (running - gain) * 5 < total * 4 THEN 'A' WHEN (running - gain) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM s
