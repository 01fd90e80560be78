SELECT crn, timezone('UTC', time_utc)::DATE AS click_date, count(*) AS click_count,
       count(*) FILTER (is_product) AS product_clicks,
       min(time_utc) AS first_click, max(time_utc) AS last_click
FROM flagged_clicks
GROUP BY ALL
