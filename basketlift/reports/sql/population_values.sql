SELECT ref_dt, if(is_target, 'target', 'control') AS population, feature, x FROM cohort_values
UNION ALL
SELECT ref_dt, 'matched', 'dist_0', dist_0 FROM match_controls
