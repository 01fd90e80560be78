SELECT *
FROM (SELECT date_trunc('week', pw_end_date)::DATE AS ref_dt, crn, min(macro_segment_curr) AS cvm
      FROM customer_value
      WHERE pw_end_date IS NOT NULL AND macro_segment_curr IS NOT NULL
      GROUP BY ALL)
LEFT JOIN segment_tiers USING (cvm)
