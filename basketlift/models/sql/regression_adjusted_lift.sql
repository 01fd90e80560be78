-- Ridge regression on two inputs, solved by Cramer's rule.
WITH outcomes AS (
    SELECT ref_dt, crn, is_target, spend_8wk AS a, spend_26wk AS b, coalesce(total_spend, 0) AS y
    FROM cohorts
    LEFT JOIN week_channel_spend USING (ref_dt, crn)
), model AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y,
           var_pop(a) + 0.001 AS aa, var_pop(b) + 0.001 AS bb, covar_pop(a, b) AS ab,
           (covar_pop(a, y) * bb - covar_pop(b, y) * ab) / (aa * bb - ab * ab) AS slope_a,
           (covar_pop(b, y) * aa - covar_pop(a, y) * ab) / (aa * bb - ab * ab) AS slope_b
    FROM outcomes
    WHERE NOT is_target
)
SELECT *, actual_spend - expected_spend AS lift
FROM (SELECT ref_dt, crn, y AS actual_spend,
             (SELECT mean_y + slope_a * (a - mean_a) + slope_b * (b - mean_b) FROM model)
                 AS expected_spend
      FROM outcomes
      WHERE is_target)
