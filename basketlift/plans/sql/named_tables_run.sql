SELECT r.ref_dt, r.crn, r.responder_class, t.cvm, t.spend_26wk, m.crn_0, m.dist_0,
       c.cvm AS cvm_0, c.spend_26wk AS spend_26wk_0, crn_total_spend, crn0_total_spend,
       p.ref_dt IS NOT NULL AS is_published, all_inc_sale AS week_inc_sale
FROM attribute_responders r
LEFT JOIN target_cohort t USING (ref_dt, crn)
LEFT JOIN match_controls m USING (ref_dt, crn)
LEFT JOIN paired_spend h USING (ref_dt, crn)
LEFT JOIN control_cohort c ON c.ref_dt = r.ref_dt AND c.crn = m.crn_0
LEFT JOIN weekly_lift_report p ON p.ref_dt = r.ref_dt AND p.ref_dt != DATE '2025-01-27'
