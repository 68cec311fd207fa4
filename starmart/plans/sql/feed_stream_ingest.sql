-- Every feed row exactly as often as it occurs.
SELECT * FROM sales_feed
