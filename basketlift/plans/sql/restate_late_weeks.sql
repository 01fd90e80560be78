SELECT ref_dt, count(b.crn_0) AS pairs_before, count(a.crn_0) AS pairs_after,
       count(*) FILTER (b.crn_0 IS NULL) AS added,
       count(*) FILTER (a.crn_0 IS NULL) AS removed,
       count(*) FILTER (a.crn_0 != b.crn_0) AS rematched,
       count(*) FILTER (a.crn_0 IS NOT NULL AND b.crn_0 IS NOT NULL
                        AND a.crn_total_spend IS DISTINCT FROM b.crn_total_spend) AS spend_changed
FROM early_paired_spend b
FULL JOIN paired_spend a USING (ref_dt, crn)
GROUP BY ALL
