-- replace: treated by offer_users
SELECT ref_dt, count(*) AS crns, sum(tot_sale) AS tot_sale, sum(off_sales) AS off_sales,
       sum(onl_sales) AS onl_sales, sum(inc_sale) AS inc_sale, sum(inc_sale_online) AS inc_sale_online,
       sum(inc_sale_offline) AS inc_sale_offline, sum(btl_inc_sale) AS btl_inc_sale,
       sum(inc_sale) - coalesce(sum(btl_inc_sale), 0) AS net_inc_sale,
       sum(offers_taken)::BIGINT AS offers_taken, avg(inc_sale) AS mean_lift
FROM customer_lift
GROUP BY ref_dt
