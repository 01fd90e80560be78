SELECT position, stage, if(position <= 3, 'skipped', 'ran') AS action,
       count(*) FILTER (ref_dt = DATE '2025-01-20') AS row_count
FROM (VALUES (1, 'attribution'), (2, 'target'), (3, 'control'), (4, 'match'), (5, 'history'),
             (6, 'report'), (7, 'publish')) AS stages (position, stage)
LEFT JOIN (SELECT 1 AS position, ref_dt FROM attribute_responders
           UNION ALL SELECT 2, ref_dt FROM target_cohort
           UNION ALL SELECT 3, ref_dt FROM control_cohort
           UNION ALL SELECT 4, ref_dt FROM match_controls
           UNION ALL SELECT 5, ref_dt FROM paired_spend
           UNION ALL SELECT unnest([6, 7]), ref_dt FROM weekly_lift_report) USING (position)
GROUP BY ALL
