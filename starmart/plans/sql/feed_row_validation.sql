-- Feed rows per data problem; all six problems listed.
WITH p(position, problem) AS (VALUES (0, 'bad_date'), (1, 'null_date'), (2, 'blank_customer_email'), (3, 'blank_product_name'), (4, 'null_amount'), (5, 'non_positive_quantity')),
c AS (SELECT
  count_if(sale_date IS NOT NULL AND (NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(sale_date, '%m/%d/%Y') IS NULL)) AS bad_date,
  count_if(sale_date IS NULL) AS null_date,
  count_if(customer_email IS NULL OR trim(customer_email, ' ') = '') AS blank_customer_email,
  count_if(product_name IS NULL OR trim(product_name, ' ') = '') AS blank_product_name,
  count_if(sale_total_price IS NULL) AS null_amount,
  count_if(sale_quantity <= 0) AS non_positive_quantity
  FROM sales_feed)
SELECT p.problem, CAST(CASE p.problem WHEN 'bad_date' THEN c.bad_date WHEN 'null_date' THEN c.null_date
  WHEN 'blank_customer_email' THEN c.blank_customer_email WHEN 'blank_product_name' THEN c.blank_product_name
  WHEN 'null_amount' THEN c.null_amount ELSE c.non_positive_quantity END AS BIGINT) AS row_count
FROM p, c
