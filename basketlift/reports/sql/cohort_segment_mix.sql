SELECT ref_dt, c.cvm, count(*) FILTER (c.is_target) AS targets,
       count(*) FILTER (NOT c.is_target) AS controls,
       count(*) FILTER (NOT f.is_target) AS controls_kept,
       c.cvm IN (SELECT cvm FROM segment_tiers) AS encodable,
       targets > 0 AND controls_kept = 0 AS needs_fallback
FROM cohorts c
LEFT JOIN match_features f USING (ref_dt, crn)
GROUP BY ref_dt, c.cvm
