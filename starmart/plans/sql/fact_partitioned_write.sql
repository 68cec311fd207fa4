-- Rows stored per (year, month) partition of the fact; NULL dates in one NULL partition.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS row_count
FROM fact_sales GROUP BY 1, 2
