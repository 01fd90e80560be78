-- replace: treated by digital_shoppers
SELECT ref_dt, sum(tot_sale) AS total_sales,
       coalesce(sum(off_sales), 0) AS offline_sales, coalesce(sum(onl_sales), 0) AS online_sales,
       coalesce(sum(btl_inc_sale) FILTER (bought_online), 0) AS online_sales_btl_inc_sales,
       coalesce(sum(inc_sale) FILTER (bought_online), 0) - online_sales_btl_inc_sales
           AS online_sales_net_inc_sales,
       coalesce(sum(inc_sale), 0) AS total_inc_sales,
       coalesce(sum(btl_inc_sale), 0) AS btl_inc_sales,
       total_inc_sales - btl_inc_sales AS net_inc_sales,
       online_sales_net_inc_sales AS base_inc_sales
FROM customer_lift
GROUP BY ref_dt
