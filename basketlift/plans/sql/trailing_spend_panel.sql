SELECT w.ref_dt, w.crn,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 57), 0)::DOUBLE / 8 AS spend_8wk,
       coalesce(sum(net) FILTER (ref_dt - start_txn_date <= 182), 0)::DOUBLE / 26 AS spend_26wk,
       (count(DISTINCT txn_week) FILTER (ref_dt - txn_week <= 182))::INT AS active_weeks,
       min(ref_dt - start_txn_date)::INT AS days_since_purchase
FROM week_channel_spend w
LEFT JOIN counted_lines l ON l.crn = w.crn AND start_txn_date < ref_dt
GROUP BY ALL
