SELECT *
FROM (SELECT txn_week AS ref_dt, crn, bool_or((checkout_nbr = 100) IS TRUE) AS bought_online
      FROM counted_lines GROUP BY ALL) b
WHERE bought_online
   OR EXISTS (SELECT 1 FROM digital_session s
              WHERE s.crn = b.crn AND platform IN ('web', 'app')
                AND timezone('UTC', start_time)::DATE - ref_dt BETWEEN 0 AND 6)
