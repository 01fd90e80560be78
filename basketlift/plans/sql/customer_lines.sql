-- The lines that spend is made of, once per holder of the card.
SELECT crn, lylty_card_nbr, start_txn_date, date_trunc('week', start_txn_date)::DATE AS txn_week,
       prod_nbr, checkout_nbr, void_flag, tot_net_excld_gst AS net, load_date
FROM sales
JOIN banner USING (division_nbr)
JOIN (SELECT DISTINCT lylty_card_nbr, crn FROM card_detail) USING (lylty_card_nbr)
WHERE lylty_card_nbr != '0' AND crn != '0' AND start_txn_date IS NOT NULL
