SELECT ref_dt, r.responder_class, count(*) AS responders, count(cvm) AS with_segment,
       count(dist_0) AS matched, count(tot_sale) AS with_spend, count(inc_sale) AS with_lift
FROM attribute_responders r
LEFT JOIN target_cohort USING (ref_dt, crn)
LEFT JOIN match_controls USING (ref_dt, crn)
LEFT JOIN customer_lift USING (ref_dt, crn)
GROUP BY ALL
