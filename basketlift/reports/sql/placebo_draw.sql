-- replace: pooled by sham_cohorts
SELECT *, 0 NOT BETWEEN ci_low AND ci_high AS false_alarm FROM lift_standard_errors
