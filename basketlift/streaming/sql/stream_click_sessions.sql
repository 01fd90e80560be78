SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS click_count, count(DISTINCT segment_value_1) AS segments
FROM (SELECT *, count(*) FILTER (silence > 1800000000)
                OVER (PARTITION BY user_id ORDER BY event_time) AS session_nbr
      FROM (SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
                      OVER (PARTITION BY user_id ORDER BY event_time) AS silence
            FROM stream_click_ingest))
GROUP BY user_id, session_nbr
