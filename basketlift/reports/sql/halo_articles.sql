WITH totals AS (
    SELECT segment AS group_id, article_nbr, count(DISTINCT (crn, start_txn_time)) AS baskets,
           coalesce(sum(l.spend), 0)::DOUBLE AS halo_spend
    FROM last_click_baskets
    JOIN purchase_lines l USING (crn, start_txn_time)
    WHERE EXISTS (SELECT 1 FROM product_group_products g WHERE g.group_id = segment)
      AND NOT EXISTS (SELECT 1 FROM product_group_products g
                      WHERE g.group_id = segment AND product_id = article_nbr)
    GROUP BY ALL
)
SELECT group_id,
       (row_number() OVER (PARTITION BY group_id
                           ORDER BY baskets DESC, halo_spend DESC, article_nbr))::INT AS position,
       * EXCLUDE (group_id)
FROM totals
QUALIFY position <= 5
