SELECT ref_dt, crn, crn_0, sqrt(a * a + b * b + c * c + d * d) / unit / 2 AS dist_0
FROM possible_pairs
QUALIFY row_number() OVER (PARTITION BY ref_dt, crn
                           ORDER BY a * a + b * b + c * c + d * d, crn_0) = 1
