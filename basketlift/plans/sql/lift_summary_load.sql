SELECT ref_dt, all_tot_sale AS tot_sale, all_off_sales AS off_sales, all_onl_sales AS onl_sales,
       all_inc_sale AS inc_sale, all_btl_inc_sale AS btl_inc_sale,
       all_net_inc_sale AS net_inc_sale, match_rate
FROM weekly_lift_report
