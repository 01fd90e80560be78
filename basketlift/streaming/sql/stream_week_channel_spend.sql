SELECT *
FROM week_channel_spend
JOIN (SELECT txn_week AS ref_dt, crn, count(*) AS lines FROM counted_lines GROUP BY ALL)
     USING (ref_dt, crn)
