SELECT date_trunc('week', timezone('UTC', time_utc))::DATE AS ref_dt, segment AS group_id,
       count(*) AS click_count, count(DISTINCT crn) AS customers, count(direct) AS converted_clicks,
       count(*) FILTER (direct) AS direct_clicks, count(*) FILTER (direct) / count(*) AS direct_rate
FROM flagged_clicks
LEFT JOIN (SELECT crn, user_id, time_utc, segment, bool_or(is_covered) AS direct
           FROM click_lines WHERE hours_later < 192 GROUP BY ALL)
     USING (crn, user_id, time_utc, segment)
WHERE is_product
GROUP BY ALL
