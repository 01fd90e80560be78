SELECT ref_dt, c.crn, cvm,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 57), 0)::DOUBLE / 8 AS spend_8wk,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 182), 0)::DOUBLE / 26 AS spend_26wk,
       is_target
FROM cohorts c
LEFT JOIN customer_lines l ON l.crn = c.crn AND start_txn_date < ref_dt AND void_flag = 'N'
GROUP BY ALL
