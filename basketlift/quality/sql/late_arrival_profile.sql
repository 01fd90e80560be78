SELECT source, ref_dt, (load_date - ref_dt - 6)::INT AS days_after_week, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY source, ref_dt ORDER BY load_date)
       / sum(count(*)) OVER (PARTITION BY source, ref_dt) AS complete_share
FROM (SELECT *, date_trunc('week', timezone('UTC', happened))::DATE AS ref_dt
      FROM (SELECT 'article_sales' AS source, start_txn_time AS happened, load_date FROM article_sales
            UNION ALL SELECT 'ad_click', event_time, load_date FROM ad_click))
WHERE ref_dt IS NOT NULL
GROUP BY source, ref_dt, load_date
