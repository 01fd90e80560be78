SELECT o.*, count(event_time) AS click_count
FROM (SELECT DISTINCT user_id, a.crn AS crn_a, b.crn AS crn_b,
             greatest(a.effective_time, b.effective_time) AS overlap_start,
             least(a.expiry_time, b.expiry_time) AS overlap_end
      FROM identity_map a
      JOIN identity_map b USING (user_id)
      WHERE a.crn < b.crn AND '0' NOT IN (user_id, a.crn, b.crn)
        AND a.effective_time <= a.expiry_time AND b.effective_time <= b.expiry_time
        AND overlap_start <= overlap_end) o
LEFT JOIN stream_click_ingest c
  ON c.user_id = o.user_id AND event_time BETWEEN overlap_start AND overlap_end
GROUP BY ALL
