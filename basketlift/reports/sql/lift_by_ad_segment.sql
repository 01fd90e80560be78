SELECT ref_dt, segment,
       EXISTS (SELECT 1 FROM product_group_products WHERE group_id = segment) AS is_product_group,
       count(*) AS crns, sum(tot_sale) AS tot_sale, sum(inc_sale) AS inc_sale
FROM customer_lift
JOIN (SELECT date_trunc('week', timezone('UTC', start_txn_time))::DATE AS ref_dt, crn,
             arg_min(segment, start_txn_time) AS segment
      FROM last_click_baskets GROUP BY ALL) USING (ref_dt, crn)
GROUP BY ref_dt, segment
