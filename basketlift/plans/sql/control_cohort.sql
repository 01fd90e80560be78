SELECT ref_dt, h.crn, cvm,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 57), 0)::DOUBLE / 8 AS spend_8wk,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 182), 0)::DOUBLE / 26 AS spend_26wk
FROM (SELECT ref_dt, crn FROM holdout_buyers
      EXCEPT SELECT ref_dt, crn FROM target_cohort
      EXCEPT SELECT ref_dt, crn FROM campaign_weeks) h
JOIN customer_week_segments USING (ref_dt, crn)
LEFT JOIN customer_lines l ON l.crn = h.crn AND start_txn_date < ref_dt AND void_flag = 'N'
GROUP BY ALL
