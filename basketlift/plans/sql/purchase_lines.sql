-- The lines that attribution looks at, once per active holder of the card.
SELECT row_number() OVER () AS line_id, crn, start_txn_time, checkout_nbr,
       date_trunc('week', timezone('UTC', start_txn_time))::DATE AS ref_dt,
       split_part(prod_nbr, '-', 1) AS article_nbr,
       tot_amt_incld_gst - tot_reward_incld_gst AS spend
FROM sales
JOIN banner USING (division_nbr)
JOIN (SELECT DISTINCT prod_nbr, division_nbr FROM article_master) USING (prod_nbr, division_nbr)
JOIN (SELECT DISTINCT * FROM card_detail) USING (lylty_card_nbr)
WHERE void_flag != 'Y' AND start_txn_time IS NOT NULL AND lylty_card_status = 1 AND crn != '0'
