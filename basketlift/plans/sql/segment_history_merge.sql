SELECT crn, min(ref_dt) AS valid_from, lead(min(ref_dt)) OVER periods - 1 AS valid_to, cvm,
       lag(cvm) OVER periods AS previous_cvm, count(*) AS scored_weeks
FROM (SELECT *, row_number() OVER (PARTITION BY crn ORDER BY ref_dt)
                - row_number() OVER (PARTITION BY crn, cvm ORDER BY ref_dt) AS island
      FROM customer_week_segments)
GROUP BY crn, cvm, island
WINDOW periods AS (PARTITION BY crn ORDER BY min(ref_dt))
