WITH categories AS (
    SELECT product_id, min(product_category_level1) AS category
    FROM product_advertised
    WHERE product_category_level1 NOT IN ('', 'Everything else')
    GROUP BY ALL
), advertised_to AS (
    SELECT DISTINCT crn, timezone('UTC', time_utc)::DATE AS clicked_on, category
    FROM resolved_clicks
    JOIN product_group_products ON group_id = segment
    JOIN categories USING (product_id)
), pair_lines AS (
    SELECT p.ref_dt, c.category, l.crn = p.crn AS is_target, coalesce(net, 0) AS amount,
           EXISTS (SELECT 1 FROM advertised_to a
                   WHERE a.crn = p.crn AND a.category = c.category
                     AND clicked_on - p.ref_dt BETWEEN -8 AND 6) AS is_clicked
    FROM customer_lift p
    JOIN counted_lines l ON txn_week = p.ref_dt AND l.crn IN (p.crn, p.crn_0)
    LEFT JOIN categories c ON product_id = split_part(prod_nbr, '-', 1)
    WHERE inc_sale IS NOT NULL
)
SELECT ref_dt, category,
       sum(if(is_target, amount, 0))::DOUBLE AS target_spend,
       sum(if(is_target, 0, amount))::DOUBLE AS control_spend,
       sum(if(is_target, amount, -amount))::DOUBLE AS inc_sale,
       sum(if(is_clicked, if(is_target, amount, -amount), 0))::DOUBLE AS clicked_inc_sale
FROM pair_lines
GROUP BY ALL
