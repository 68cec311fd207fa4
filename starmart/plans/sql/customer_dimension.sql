-- One cleaned row per customer email; survivor: lowest id, then cleaned columns ascending, NULLs last.
WITH c AS (
  SELECT id, trim(customer_first_name, ' ') AS first_name, trim(customer_last_name, ' ') AS last_name,
         customer_age AS age, lower(trim(customer_email, ' ')) AS email, trim(customer_country, ' ') AS country,
         trim(customer_postal_code, ' ') AS postal_code, lower(trim(customer_pet_type, ' ')) AS pet_type,
         trim(customer_pet_name, ' ') AS pet_name, trim(customer_pet_breed, ' ') AS pet_breed
  FROM sales_feed)
SELECT first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
         age ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST, postal_code ASC NULLS LAST, pet_type ASC NULLS LAST,
         pet_name ASC NULLS LAST, pet_breed ASC NULLS LAST) AS rn
  FROM c) WHERE rn = 1
