SELECT r.ref_dt, all_tot_sale AS total_sales, all_inc_sale AS base_inc_sales,
       coalesce(sum(web_inc_sales), 0) AS web_inc_sales_sum,
       coalesce(sum(app_inc_sales), 0) AS app_inc_sales_sum,
       web_inc_sales_sum + app_inc_sales_sum AS web_app_inc_sales_sum,
       all_inc_sale + web_app_inc_sales_sum AS final_sum
FROM weekly_lift_report r
LEFT JOIN web_app_lift_split s ON s.ref_dt - r.ref_dt BETWEEN 0 AND 5
GROUP BY r.ref_dt, all_tot_sale, all_inc_sale
