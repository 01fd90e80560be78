-- The history table, without the time of writing.
SELECT p.ref_dt, p.crn, p.crn_0,
       t.total_spend AS crn_total_spend, t.online_spend AS crn_online_spend,
       t.offline_spend AS crn_offline_spend,
       k.total_spend AS crn0_total_spend, k.online_spend AS crn0_online_spend,
       k.offline_spend AS crn0_offline_spend,
       who.* EXCLUDE (ref_dt, crn)
FROM match_controls p
LEFT JOIN treated who USING (ref_dt, crn)
LEFT JOIN week_channel_spend t USING (ref_dt, crn)
LEFT JOIN week_channel_spend k ON (k.ref_dt, k.crn) = (p.ref_dt, p.crn_0)
