SELECT d.*, coalesce(web_inc_sales, 0) AS web_inc_sales_sum, coalesce(app_inc_sales, 0) AS app_inc_sales_sum,
       web_inc_sales_sum + app_inc_sales_sum AS web_app_inc_sales_sum,
       base_inc_sales + web_app_inc_sales_sum AS final_sum
FROM digital_shopper_lift d
LEFT JOIN web_app_lift_split USING (ref_dt)
