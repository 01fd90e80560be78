SELECT crn, start_txn_time, time_utc AS click_time, segment, leading_clicks, spend
FROM click_baskets
QUALIFY row_number() OVER (PARTITION BY crn, start_txn_time ORDER BY time_utc DESC, segment) = 1
