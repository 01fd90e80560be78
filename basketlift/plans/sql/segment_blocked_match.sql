SELECT ref_dt, crn, cvm, crn_0, sqrt(a * a + b * b) / unit / sqrt(2) AS dist_0,
       NOT same_segment AS used_fallback
FROM possible_pairs
QUALIFY row_number() OVER (PARTITION BY ref_dt, crn
                           ORDER BY same_segment DESC, a * a + b * b, crn_0) = 1
