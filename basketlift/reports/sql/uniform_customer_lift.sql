-- replace: pooled by uniform_cohorts
SELECT * FROM customer_lift
