SELECT crn, start_txn_time, count(*) AS lines, sum(spend)::DOUBLE AS spend
FROM purchase_lines
GROUP BY ALL
