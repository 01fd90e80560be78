-- replace: treated by store_visit_responders
SELECT ref_dt, touchpoint, count(*) AS crns, sum(tot_sale) AS tot_sale, sum(inc_sale) AS inc_sale,
       sum(btl_inc_sale) AS btl_inc_sale, sum(inc_sale) - sum(btl_inc_sale) AS net_inc_sale
FROM (SELECT *, unnest(['all', 'web', 'app', 'browse', 'search', 'catalogue']) AS touchpoint,
             unnest([true, by_web, by_app, by_browse, by_search, by_catalogue]) AS used
      FROM customer_lift)
WHERE used
GROUP BY ALL
