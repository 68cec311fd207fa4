-- One cleaned row per supplier email; survivor: lowest id, then cleaned columns ascending, NULLs last.
WITH c AS (
  SELECT id, trim(supplier_name, ' ') AS supplier_name, trim(supplier_contact, ' ') AS contact_name,
         lower(trim(supplier_email, ' ')) AS email, trim(supplier_phone, ' ') AS phone, trim(supplier_address, ' ') AS address,
         trim(supplier_city, ' ') AS city, trim(supplier_country, ' ') AS country
  FROM sales_feed)
SELECT supplier_name, contact_name, email, phone, address, city, country FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id ASC NULLS LAST, supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST,
         email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, city ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
