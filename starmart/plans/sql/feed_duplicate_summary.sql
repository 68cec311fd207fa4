-- Total rows, distinct rows over all 50 columns, and the difference.
SELECT (SELECT count(*) FROM sales_feed) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS distinct_rows,
       (SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS duplicate_rows
