SELECT click_kind, lag_hours, count(lag_hours) AS conversions,
       sum(conversions) OVER (PARTITION BY click_kind ORDER BY lag_hours)
       / sum(count(*)) OVER (PARTITION BY click_kind) AS cumulative_rate
FROM (SELECT if(is_product, 'product', 'generic') AS click_kind, min(hours_later)::INT AS lag_hours
      FROM flagged_clicks
      LEFT JOIN click_baskets USING (crn, user_id, time_utc, segment)
      GROUP BY crn, user_id, time_utc, segment, is_product)
GROUP BY click_kind, lag_hours
QUALIFY lag_hours IS NOT NULL
