SELECT *
FROM attribute_responders
JOIN (SELECT ref_dt, crn, min(start_txn_time) AS first_purchase
      FROM click_lines WHERE hours_later < 192 GROUP BY ALL) USING (ref_dt, crn)
