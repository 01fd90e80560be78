SELECT crn, user_id, event_time AS time_utc, timezone('UTC', event_time)::DATE AS click_date,
       group_id, group_text, product_id, article_name
FROM ad_click
JOIN (SELECT DISTINCT * FROM identity_map) USING (user_id)
LEFT JOIN product_group_products ON group_id = segment_value_1
LEFT JOIN (SELECT DISTINCT article_nbr, article_name
           FROM article_master JOIN banner USING (division_nbr)) ON article_nbr = product_id
WHERE user_id != '0' AND segment_value_1 IS NOT NULL
  AND event_time BETWEEN effective_time AND expiry_time
