-- Daily revenue and count per stored store email over all dated sales.
SELECT store_email, sale_date, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS sales_count
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
