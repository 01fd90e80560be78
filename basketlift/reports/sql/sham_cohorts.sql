SELECT *, md5(concat_ws('/', 0, ref_dt, crn)) < '8' AS is_target FROM control_cohort
