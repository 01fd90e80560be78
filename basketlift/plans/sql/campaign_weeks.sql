SELECT date_trunc('week', fw_start_date)::DATE AS ref_dt, crn, sum(inc_sales) AS btl_inc_sale
FROM campaign_sales
GROUP BY ALL
