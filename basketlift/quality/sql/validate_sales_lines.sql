SELECT date_trunc('week', start_txn_date)::DATE AS ref_dt,
       CASE WHEN start_txn_date IS NULL THEN 'no_date'
            WHEN coalesce(division_nbr, 0) NOT IN (1005, 1030) THEN 'other_division'
            WHEN void_flag IS DISTINCT FROM 'N' THEN 'void'
            WHEN coalesce(lylty_card_nbr, '0') IN ('0', '-1') THEN 'no_card'
            WHEN holders IS NULL THEN 'unknown_card'
            WHEN holders = 0 THEN 'no_customer'
            WHEN tot_net_excld_gst IS NULL THEN 'no_amount'
            ELSE 'ok' END AS verdict,
       count(*) AS lines, coalesce(sum(tot_net_excld_gst), 0)::DOUBLE AS net_sales
FROM article_sales
LEFT JOIN (SELECT lylty_card_nbr, count(*) FILTER (crn NOT IN ('0', '-1')) AS holders
           FROM card_detail GROUP BY ALL) USING (lylty_card_nbr)
GROUP BY ALL
