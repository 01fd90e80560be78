SELECT ref_dt, responder_class, cvm, count(*) AS customer_weeks, count(DISTINCT crn) AS customers,
       sum(tot_sale) AS tot_sale, sum(inc_sale) AS inc_sale, median(inc_sale) AS median_lift
FROM customer_lift
JOIN target_cohort USING (ref_dt, crn)
GROUP BY CUBE (ref_dt, responder_class, cvm)
HAVING count(*) > 0
