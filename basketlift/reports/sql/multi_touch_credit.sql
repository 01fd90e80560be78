SELECT date_trunc('week', timezone('UTC', start_txn_time))::DATE AS ref_dt, segment,
       sum(1 / leading_clicks) AS basket_credit, sum(spend / leading_clicks) AS spend_credit
FROM click_baskets
WHERE spend > 0
GROUP BY ALL
