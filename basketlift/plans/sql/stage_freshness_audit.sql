WITH audited AS (
    SELECT DATE '2024-12-02' + 7 * n::INT AS ref_dt, ref_dt <= DATE '2025-01-20' AS is_built, position, stage
    FROM range(10) AS mondays (n),
         (VALUES (1, 'attribution'), (2, 'target'), (3, 'control'), (4, 'match'), (5, 'history'),
                 (6, 'report'), (7, 'publish')) AS stages (position, stage)
), inputs AS (
    SELECT ref_dt, position, load_date
    FROM audited JOIN ad_click ON timezone('UTC', event_time)::DATE - ref_dt BETWEEN -8 AND 6
    UNION ALL
    SELECT ref_dt, position, load_date
    FROM audited JOIN article_sales
      ON timezone('UTC', start_txn_time)::DATE - ref_dt BETWEEN 0 AND 6
      OR (position >= 2 AND start_txn_date - ref_dt BETWEEN -183 AND if(position = 2, -1, 6))
), loads AS (
    SELECT ref_dt, position, count(*) FILTER (load_date > DATE '2025-01-21') AS late,
           max(load_date) FILTER (load_date <= DATE '2025-01-21') AS latest
    FROM inputs GROUP BY ALL
)
SELECT ref_dt, stage,
       CASE WHEN NOT is_built THEN 'missing'
            WHEN ref_dt = DATE '2024-12-09' AND position >= 4 THEN 'stale_settings'
            WHEN late > 0 THEN 'stale_data' ELSE 'fresh' END AS status,
       if(is_built, coalesce(row_count, 0), NULL) AS row_count,
       if(is_built, latest, NULL) AS built_through, coalesce(late, 0) AS late_rows
FROM audited
LEFT JOIN loads USING (ref_dt, position)
LEFT JOIN early_stage_rows USING (ref_dt, position)
