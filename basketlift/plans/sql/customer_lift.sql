SELECT * EXCLUDE (crn_total_spend, crn_online_spend, crn_offline_spend,
                  crn0_total_spend, crn0_online_spend, crn0_offline_spend, btl_inc_sale),
       crn_total_spend AS tot_sale, crn_offline_spend AS off_sales, crn_online_spend AS onl_sales,
       (tot_sale - crn0_total_spend)::DECIMAL(28, 2)::DOUBLE AS inc_sale,
       inc_sale * onl_sales / tot_sale AS inc_sale_online,
       inc_sale * off_sales / tot_sale AS inc_sale_offline,
       btl_inc_sale::DOUBLE AS btl_inc_sale
FROM paired_spend
LEFT JOIN campaign_weeks USING (ref_dt, crn)
WHERE crn_total_spend > 0
