-- Dated fact rows with year, month and a zero-padded 'yyyy-MM' label.
SELECT *, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, strftime(sale_date, '%Y-%m') AS period
FROM fact_sales WHERE sale_date IS NOT NULL
