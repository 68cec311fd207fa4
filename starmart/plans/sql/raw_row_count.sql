-- Rows of the raw feed.
SELECT count(*) AS row_count FROM sales_feed
