SELECT r.ref_dt, r.all_inc_sale AS inc_sale,
       if(r.match_rate > 0 AND r.match_rate <= 1, r.all_inc_sale / r.match_rate, NULL) AS grossed_up,
       r.all_inc_sale - sum(e.all_inc_sale) FILTER (r.ref_dt - e.ref_dt = 7) AS week_change,
       avg(e.all_inc_sale) FILTER (r.ref_dt - e.ref_dt <= 21) AS mean_4wk,
       sum(e.all_inc_sale) AS cumulative
FROM weekly_lift_report r
JOIN weekly_lift_report e ON e.ref_dt <= r.ref_dt
GROUP BY r.ref_dt, r.all_inc_sale, r.match_rate
