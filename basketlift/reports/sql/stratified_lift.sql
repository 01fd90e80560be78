SELECT ref_dt, count(*) AS targets, count(gap) AS covered_targets,
       count(DISTINCT (cvm, quartile)) FILTER (gap IS NOT NULL) AS strata, avg(gap) AS mean_lift
FROM (SELECT *, outcome - avg(outcome) FILTER (NOT is_target)
                          OVER (PARTITION BY ref_dt, cvm, quartile) AS gap
      FROM (SELECT *, ceil(4 * rank_26wk) AS quartile, coalesce(total_spend, 0) AS outcome
            FROM match_features LEFT JOIN week_channel_spend USING (ref_dt, crn)))
WHERE is_target
GROUP BY ALL
