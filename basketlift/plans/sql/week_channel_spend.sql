SELECT txn_week AS ref_dt, crn,
       sum(if(checkout_nbr = 100, net, 0))::DOUBLE AS online_spend,
       sum(if(checkout_nbr != 100, net, 0))::DOUBLE AS offline_spend,
       sum(net)::DOUBLE AS total_spend
FROM counted_lines
GROUP BY ALL
