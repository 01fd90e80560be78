WITH delivered AS (
    SELECT DISTINCT user_id, event_time AS time_utc, segment_value_1 AS segment,
           date_trunc('week', timezone('UTC', event_time))::DATE AS ref_dt
    FROM ad_click
    WHERE event_time IS NOT NULL
)
SELECT ref_dt, count(*) AS click_count,
       count(*) FILTER (user_id != '0' AND segment IS NOT NULL) AS usable,
       count(owners) AS resolved, count(*) FILTER (owners > 1) AS ambiguous,
       count(owners) / count(*) AS observed_rate, match_rate AS reported_rate
FROM delivered
LEFT JOIN (SELECT user_id, time_utc, segment, count(*) AS owners FROM resolved_clicks GROUP BY ALL)
     USING (user_id, time_utc, segment)
LEFT JOIN reported_rates USING (ref_dt)
GROUP BY ALL
