SELECT ref_dt, count(*) AS pairs, count(*) FILTER (l.crn_0 != u.crn_0) AS rematched,
       sum(l.inc_sale) AS inc_sale, sum(u.inc_sale) AS uniform_inc_sale
FROM customer_lift l
JOIN uniform_customer_lift u USING (ref_dt, crn)
GROUP BY ALL
