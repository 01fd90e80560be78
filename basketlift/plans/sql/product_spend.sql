SELECT ref_dt, crn, start_txn_time, article_nbr,
       if(checkout_nbr = 100, 'online', 'instore') AS checkout_type, sum(spend)::DOUBLE AS spend
FROM purchase_lines l
WHERE EXISTS (SELECT 1 FROM flagged_clicks c
              WHERE c.crn = l.crn AND is_product
                AND timezone('UTC', time_utc)::DATE - ref_dt BETWEEN -8 AND 6)
GROUP BY ALL
