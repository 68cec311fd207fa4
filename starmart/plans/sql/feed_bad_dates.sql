-- Distinct non-NULL sale date texts that are not exactly M/d/yyyy naming a real day.
SELECT sale_date, count(*) AS row_count FROM sales_feed WHERE sale_date IS NOT NULL AND (NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(sale_date, '%m/%d/%Y') IS NULL) GROUP BY sale_date
