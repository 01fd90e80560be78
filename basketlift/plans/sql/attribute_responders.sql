SELECT ref_dt, crn,
       CASE WHEN bool_or(is_covered) THEN 'direct'
            WHEN bool_or(is_product) THEN 'indirect'
            ELSE 'generic' END AS responder_class
FROM click_lines
WHERE hours_later < 192
GROUP BY ALL
