-- replace: sales by early_sales
-- replace: clicks by early_clicks
SELECT * FROM paired_spend
