WITH arms AS (
    SELECT ref_dt, coalesce(w.total_spend, 0) AS outcome, l.inc_sale, c.btl_inc_sale,
           EXISTS (SELECT 1 FROM control_group g
                   WHERE g.crn = s.crn AND control_type = 1
                     AND s.ref_dt BETWEEN control_start_date AND control_end_date) AS held
    FROM customer_week_segments s
    LEFT JOIN week_channel_spend w USING (ref_dt, crn)
    LEFT JOIN customer_lift l USING (ref_dt, crn)
    LEFT JOIN campaign_weeks c USING (ref_dt, crn)
    WHERE crn NOT IN ('0', '-1')
)
SELECT ref_dt, count(*) FILTER (NOT held) AS marketed, count(*) FILTER (held) AS held_out,
       avg(outcome) FILTER (NOT held) - avg(outcome) FILTER (held) AS mean_lift,
       sqrt(var_samp(outcome) FILTER (NOT held) / marketed + var_samp(outcome) FILTER (held) / held_out)
           AS standard_error,
       mean_lift * marketed AS total_lift,
       coalesce(sum(inc_sale) FILTER (NOT held), 0)::DOUBLE AS ads_claimed,
       coalesce(sum(btl_inc_sale) FILTER (NOT held), 0)::DOUBLE AS campaigns_claimed
FROM arms
GROUP BY ref_dt
HAVING marketed > 0 AND held_out > 0
