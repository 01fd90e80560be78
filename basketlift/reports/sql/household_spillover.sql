WITH clickers AS (
    SELECT crn, household, timezone('UTC', time_utc)::DATE AS click_date
    FROM resolved_clicks
    LEFT JOIN customer_households USING (crn)
), exposed AS (
    SELECT l.*,
           CASE WHEN EXISTS (SELECT 1 FROM clickers c
                             WHERE c.crn = crn_0 AND click_date - ref_dt BETWEEN -8 AND 6)
                THEN 'self'
                WHEN EXISTS (SELECT 1 FROM clickers c
                             WHERE c.household = h.household
                               AND click_date - ref_dt BETWEEN -8 AND 6)
                THEN 'household'
                ELSE 'none' END AS control_exposure
    FROM customer_lift l
    LEFT JOIN customer_households h ON h.crn = crn_0
    WHERE inc_sale IS NOT NULL
)
SELECT ref_dt, control_exposure, count(DISTINCT crn_0) AS controls, count(*) AS pairs,
       avg(inc_sale) AS mean_lift
FROM exposed
GROUP BY ALL
