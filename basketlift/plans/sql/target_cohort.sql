SELECT ref_dt, t.crn, cvm,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 57), 0)::DOUBLE / 8 AS spend_8wk,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 183), 0)::DOUBLE / 26 AS spend_26wk
FROM treated t
JOIN customer_week_segments USING (ref_dt, crn)
LEFT JOIN customer_lines l ON l.crn = t.crn AND start_txn_date < ref_dt
GROUP BY ALL
