SELECT DISTINCT crn, user_id, event_time AS time_utc, segment_value_1 AS segment
FROM clicks
JOIN identity_map USING (user_id)
WHERE user_id != '0' AND crn != '0' AND segment_value_1 IS NOT NULL
  AND event_time BETWEEN effective_time AND expiry_time
