-- The one figure per week that stands for each published table.
SELECT 'search' AS study, ref_dt, all_inc_sale AS lift FROM weekly_lift_report
UNION ALL SELECT 'variety', ref_dt, inc_sale FROM second_banner_lift
UNION ALL SELECT 'offers', ref_dt, inc_sale FROM recommended_offers_lift
UNION ALL SELECT 'store_visit', ref_dt, inc_sale FROM store_visit_lift WHERE touchpoint = 'all'
UNION ALL SELECT 'channels', ref_dt, net_inc_sale FROM web_app_lift_split
UNION ALL SELECT 'digital', ref_dt, total_inc_sales FROM digital_shopper_lift
UNION ALL SELECT 'combined', ref_dt, final_sum FROM digital_results_run
