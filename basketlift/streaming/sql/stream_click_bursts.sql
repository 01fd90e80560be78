SELECT user_id, to_timestamp(60 * first_minute) AS window_start,
       to_timestamp(60 * (first_minute + 5)) AS window_end, count(*) AS click_count
FROM (SELECT user_id, floor(epoch_us(event_time) / 60000000) - unnest(range(5)) AS first_minute
      FROM ad_click
      WHERE user_id != '0' AND event_time IS NOT NULL)
GROUP BY ALL
HAVING count(*) >= 15
