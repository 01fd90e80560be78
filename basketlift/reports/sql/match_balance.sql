WITH shares AS (
    SELECT *, sum(is_target::INT) OVER so_far / sum(is_target::INT) OVER whole
              - coalesce(sum(uses) OVER so_far, 0) / sum(uses) OVER whole AS gap
    FROM cohort_values
    LEFT JOIN control_uses USING (ref_dt, crn)
    WINDOW whole AS (PARTITION BY ref_dt, feature), so_far AS (PARTITION BY ref_dt, feature ORDER BY x)
), moments AS (
    SELECT ref_dt, feature, avg(x) FILTER (is_target) AS target_mean,
           avg(x) FILTER (NOT is_target) AS control_mean, sum(x * uses) / sum(uses) AS matched_mean,
           sqrt((var_samp(x) FILTER (is_target) + var_samp(x) FILTER (NOT is_target)) / 2) AS s,
           max(abs(gap)) AS ks_after
    FROM shares
    GROUP BY ALL
    HAVING sum(uses) > 0
)
SELECT * EXCLUDE (s, ks_after), (target_mean - control_mean) / nullif(s, 0) AS smd_before,
       (target_mean - matched_mean) / nullif(s, 0) AS smd_after, ks_after
FROM moments
