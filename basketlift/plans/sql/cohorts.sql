SELECT *, true AS is_target FROM target_cohort
UNION ALL
SELECT *, false FROM control_cohort
