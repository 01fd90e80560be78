-- Twice each feature's average position in the week's pool: a and b out of n, c and d out of m.
SELECT ref_dt, crn, is_target, cvm,
       (rank() OVER by_8wk + count(*) OVER by_8wk)::HUGEINT AS a,
       (rank() OVER by_26wk + count(*) OVER by_26wk)::HUGEINT AS b,
       if(cvm_value IS NULL, 0, rank() OVER by_value + count(*) OVER by_value)::HUGEINT AS c,
       if(cvm_sow IS NULL, 0, rank() OVER by_sow + count(*) OVER by_sow)::HUGEINT AS d,
       2 * count(*) OVER (PARTITION BY ref_dt) AS n,
       greatest(2 * count(cvm_value) OVER (PARTITION BY ref_dt), 1) AS m
FROM pooled
JOIN (SELECT ref_dt, bool_or(cvm = 'INACTIVE') AS has_inactive, bool_or(cvm = 'LAPSED') AS has_lapsed
      FROM pooled WHERE is_target GROUP BY ALL) USING (ref_dt)
LEFT JOIN segment_tiers USING (cvm)
WHERE is_target OR ((has_inactive OR cvm NOT IN ('INACTIVE', 'NA'))
                    AND (has_lapsed OR cvm NOT IN ('LAPSED', 'NA')))
WINDOW by_8wk AS (PARTITION BY ref_dt ORDER BY spend_8wk),
       by_26wk AS (PARTITION BY ref_dt ORDER BY spend_26wk),
       by_value AS (PARTITION BY ref_dt ORDER BY cvm_value NULLS LAST),
       by_sow AS (PARTITION BY ref_dt ORDER BY cvm_sow NULLS LAST)
