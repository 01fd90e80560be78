WITH deviations AS (
    SELECT *, inc_sale - avg(inc_sale) OVER (PARTITION BY ref_dt) AS deviation
    FROM customer_lift
    WHERE inc_sale IS NOT NULL
), clustered AS (
    SELECT *, sum(deviation) OVER (PARTITION BY ref_dt, crn_0) AS control_deviation FROM deviations
)
SELECT ref_dt, count(*) AS pairs, count(DISTINCT crn_0) AS controls, avg(inc_sale) AS mean_lift,
       stddev_samp(inc_sale) / sqrt(pairs) AS se_paired,
       sqrt(abs(sum(deviation * control_deviation)) * controls / nullif(controls - 1, 0)) / pairs
           AS se_clustered,
       mean_lift - 1.96 * se_clustered AS ci_low, mean_lift + 1.96 * se_clustered AS ci_high
FROM clustered
GROUP BY ref_dt
