WITH direct AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM purchase_lines e
                          WHERE e.crn = l.crn AND e.article_nbr = l.article_nbr
                            AND l.ref_dt - timezone('UTC', e.start_txn_time)::DATE BETWEEN 1 AND 182)
              AS is_new
    FROM purchase_lines l
    WHERE line_id IN (SELECT line_id FROM click_lines WHERE is_covered AND hours_later < 192)
), totals AS (
    SELECT ref_dt, article_nbr, coalesce(sum(spend), 0)::DOUBLE AS direct_spend,
           count(DISTINCT crn) AS buyers, count(DISTINCT crn) FILTER (is_new) AS new_buyers
    FROM direct
    GROUP BY ALL
)
SELECT ref_dt,
       (row_number() OVER (PARTITION BY ref_dt ORDER BY direct_spend DESC, article_nbr))::INT AS position,
       * EXCLUDE (ref_dt)
FROM totals
QUALIFY position <= 20
