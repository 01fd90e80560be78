SELECT DISTINCT user_id, event_time, segment_value_1, timezone('UTC', event_time)::DATE AS click_date
FROM ad_click
WHERE user_id != '0' AND event_time IS NOT NULL AND segment_value_1 IS NOT NULL
