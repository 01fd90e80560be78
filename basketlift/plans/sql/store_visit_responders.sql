SELECT ref_dt, crn,
       bool_or((platform = 'web') IS TRUE) AS by_web,
       bool_or((platform = 'app') IS TRUE) AS by_app,
       bool_or((activity = 'browse') IS TRUE) AS by_browse,
       bool_or((activity = 'search') IS TRUE) AS by_search,
       bool_or((activity = 'catalogue') IS TRUE) AS by_catalogue
FROM purchase_lines
JOIN digital_session USING (crn)
WHERE checkout_nbr IS DISTINCT FROM 100
  AND epoch_us(start_txn_time) - epoch_us(start_time) BETWEEN 1000000 AND 192 * 3600000000 - 1
GROUP BY ALL
