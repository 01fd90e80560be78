SELECT txn_week AS ref_dt, crn, count(*) AS lines,
       count(*) FILTER (checkout_nbr = 100) AS online_lines
FROM customer_lines l
WHERE void_flag = 'N'
  AND EXISTS (SELECT 1 FROM control_group h
              WHERE h.crn = l.crn AND control_type = 1
                AND start_txn_date BETWEEN control_start_date AND control_end_date)
GROUP BY ALL
