-- One cleaned row per seller email; survivor: lowest id, then cleaned columns ascending, NULLs last.
WITH c AS (
  SELECT id, trim(seller_first_name, ' ') AS first_name, trim(seller_last_name, ' ') AS last_name,
         lower(trim(seller_email, ' ')) AS email, trim(seller_country, ' ') AS country, trim(seller_postal_code, ' ') AS postal_code
  FROM sales_feed)
SELECT first_name, last_name, email, country, postal_code FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
         email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
