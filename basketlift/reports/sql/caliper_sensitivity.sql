SELECT ref_dt, caliper_permille, count(kept) AS kept_pairs, count(kept) / count(*) AS kept_share,
       sum(kept) AS inc_sale, avg(kept) AS mean_lift
FROM (SELECT *, if(dist_0 <= caliper_permille / 1000 + 1e-12, inc_sale, NULL) AS kept
      FROM (SELECT *, unnest([1, 5, 20, 100, 1000]) AS caliper_permille FROM customer_lift)
      JOIN match_controls USING (ref_dt, crn, crn_0)
      WHERE inc_sale IS NOT NULL)
GROUP BY ALL
