-- Every click with every basket that it leads to.
SELECT *, (epoch_us(start_txn_time) - epoch_us(time_utc)) // 3600000000 AS hours_later,
       count(*) OVER (PARTITION BY crn, start_txn_time) AS leading_clicks
FROM resolved_clicks
JOIN basket_spend USING (crn)
WHERE epoch_us(start_txn_time) - epoch_us(time_utc) >= 1000000 AND hours_later < 192
