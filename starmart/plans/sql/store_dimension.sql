-- One cleaned row per store email; survivor: lowest id, then cleaned columns ascending, NULLs last.
WITH c AS (
  SELECT id, trim(store_name, ' ') AS store_name, trim(store_location, ' ') AS location, trim(store_city, ' ') AS city,
         trim(store_state, ' ') AS state, trim(store_country, ' ') AS country, trim(store_phone, ' ') AS phone,
         lower(trim(store_email, ' ')) AS email
  FROM sales_feed)
SELECT store_name, location, city, state, country, phone, email FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id ASC NULLS LAST, store_name ASC NULLS LAST, location ASC NULLS LAST,
         city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
