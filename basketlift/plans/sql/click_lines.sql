-- Every click with every line that its customer bought at least a second later.
SELECT *, (epoch_us(start_txn_time) - epoch_us(time_utc)) // 3600000000 AS hours_later,
       EXISTS (SELECT 1 FROM product_group_products
               WHERE group_id = segment AND product_id = article_nbr) AS is_covered
FROM flagged_clicks
JOIN purchase_lines USING (crn)
WHERE epoch_us(start_txn_time) - epoch_us(time_utc) >= 1000000
