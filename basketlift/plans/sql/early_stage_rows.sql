-- replace: sales by early_sales
-- replace: clicks by early_clicks
SELECT position, ref_dt, count(*) AS row_count
FROM (SELECT 1 AS position, ref_dt FROM attribute_responders
      UNION ALL SELECT 2, ref_dt FROM target_cohort
      UNION ALL SELECT 3, ref_dt FROM control_cohort
      UNION ALL SELECT unnest([4, 5]), ref_dt FROM match_controls
      UNION ALL SELECT unnest([6, 7]), ref_dt FROM weekly_lift_report)
GROUP BY ALL
