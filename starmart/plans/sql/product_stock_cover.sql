-- Per product with dated sales: latest stock, units sold in the feed's last 90 days, days of stock left.
WITH s AS (
  SELECT trim(product_name, ' ') AS product_name, trim(product_brand, ' ') AS brand, id, product_quantity, sale_quantity,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM sales_feed),
d AS (SELECT *, row_number() OVER (PARTITION BY product_name, brand ORDER BY day DESC, id ASC NULLS LAST, product_quantity ASC NULLS LAST) AS rn
      FROM s WHERE day IS NOT NULL)
SELECT product_name, brand, max(product_quantity) FILTER (WHERE rn = 1) AS stock,
       CAST(coalesce(sum(sale_quantity) FILTER (WHERE day > (SELECT max(day) FROM s) - 90), 0) AS BIGINT) AS recent_units,
       CASE WHEN coalesce(sum(sale_quantity) FILTER (WHERE day > (SELECT max(day) FROM s) - 90), 0) > 0
            THEN CAST(max(product_quantity) FILTER (WHERE rn = 1) AS DOUBLE) * 90 / sum(sale_quantity) FILTER (WHERE day > (SELECT max(day) FROM s) - 90) END AS days_left
FROM d GROUP BY product_name, brand
