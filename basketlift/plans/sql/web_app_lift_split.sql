SELECT ref_dt, tot_sale, 0::DOUBLE AS sales_cap, 1::DOUBLE AS sales_factor, net_inc_sale,
       coalesce(web, 0)::DOUBLE AS web_sessions, coalesce(app, 0)::DOUBLE AS app_sessions,
       app / nullif(web + app, 0) AS web_app_ratio,
       (1 - web_app_ratio) * net_inc_sale AS web_inc_sales,
       web_app_ratio * net_inc_sale AS app_inc_sales, 0::DOUBLE AS total_web_app_inc_sales
FROM store_visit_lift
LEFT JOIN (SELECT date_trunc('week', timezone('UTC', start_time))::DATE AS ref_dt,
                  count(DISTINCT session_id) FILTER (platform = 'web') AS web,
                  count(DISTINCT session_id) FILTER (platform = 'app') AS app
           FROM digital_session GROUP BY ALL) USING (ref_dt)
WHERE touchpoint = 'all'
