WITH members AS (
    SELECT ref_dt, offer_nbr, crn, min(use_date) AS first_use FROM taken_offers GROUP BY ALL
    UNION
    SELECT u.ref_dt, offer_nbr, l.crn, NULL
    FROM (SELECT DISTINCT ref_dt, offer_nbr, article_nbr FROM taken_offers) u
    JOIN counted_lines l ON txn_week = u.ref_dt AND split_part(prod_nbr, '-', 1) = article_nbr
    JOIN holdout_buyers h ON h.ref_dt = u.ref_dt AND h.crn = l.crn
    WHERE prod_nbr IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM taken_offers t WHERE t.ref_dt = u.ref_dt AND t.crn = l.crn)
), ranked AS (
    SELECT members.*, first_use IS NOT NULL AS is_target,
           if(spend_8wk IS NULL, 0, rank() OVER by_8wk + count(*) OVER by_8wk) AS a,
           if(spend_26wk IS NULL, 0, rank() OVER by_26wk + count(*) OVER by_26wk) AS b,
           greatest(2 * count(spend_8wk) OVER (PARTITION BY ref_dt), 1) AS unit
    FROM members
    LEFT JOIN trailing_spend_panel USING (ref_dt, crn)
    WINDOW by_8wk AS (PARTITION BY ref_dt ORDER BY spend_8wk NULLS LAST),
           by_26wk AS (PARTITION BY ref_dt ORDER BY spend_26wk NULLS LAST)
)
SELECT t.ref_dt, t.offer_nbr, t.crn, t.first_use, k.crn AS crn_0,
       sqrt(((t.a - k.a) ** 2 + (t.b - k.b) ** 2) / 2) / t.unit AS dist_0,
       t.offer_nbr != k.offer_nbr AS used_fallback
FROM ranked t
JOIN ranked k ON k.ref_dt = t.ref_dt
WHERE t.is_target AND NOT k.is_target
QUALIFY row_number() OVER (PARTITION BY t.ref_dt, t.offer_nbr, t.crn
                           ORDER BY used_fallback, (t.a - k.a) ** 2 + (t.b - k.b) ** 2, k.crn) = 1
