-- Monthly revenue, count and units over all dated sales.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count, CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
