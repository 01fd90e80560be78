SELECT ref_dt,
       CASE WHEN v.crn_0 IS NULL THEN 'search' WHEN a.crn_0 IS NULL THEN 'store_visit' ELSE 'both' END
           AS claimed_by,
       count(*) AS crns, sum(a.inc_sale) AS ad_inc_sale, sum(v.inc_sale) AS visit_inc_sale
FROM customer_lift a
FULL JOIN visitor_lift v USING (ref_dt, crn)
GROUP BY ALL
