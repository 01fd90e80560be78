SELECT *, gap - avg(gap) FILTER (week_offset < 0) OVER (PARTITION BY ref_dt) AS adjusted_gap
FROM (SELECT p.ref_dt, week_offset, count(*) AS pairs,
             avg(coalesce(t.total_spend, 0)) AS target_mean,
             avg(coalesce(k.total_spend, 0)) AS control_mean, target_mean - control_mean AS gap
      FROM (SELECT *, unnest(generate_series(-8, 4))::INT AS week_offset FROM match_controls) p
      LEFT JOIN week_channel_spend t ON t.crn = p.crn AND t.ref_dt = p.ref_dt + 7 * week_offset
      LEFT JOIN week_channel_spend k ON k.crn = p.crn_0 AND k.ref_dt = p.ref_dt + 7 * week_offset
      WHERE p.ref_dt + 7 * week_offset BETWEEN (SELECT min(ref_dt) FROM week_channel_spend)
                                           AND (SELECT max(ref_dt) FROM week_channel_spend)
      GROUP BY p.ref_dt, week_offset)
