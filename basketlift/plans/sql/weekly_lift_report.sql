-- `share` is 1 for a row of the scope's class and 0 for any other, which then contributes 0.
WITH scoped AS (
    SELECT *, unnest(['all', 'direct', 'indirect', 'generic']) AS scope FROM customer_lift
), terms AS (
    SELECT ref_dt, scope, (scope IN ('all', responder_class))::INT AS share,
           if(scope IN ('all', responder_class), COLUMNS('sale'), 0)
    FROM scoped
), netted AS (
    SELECT *, sum(inc_sale) OVER cell - sum(btl_inc_sale) OVER cell AS net
    FROM terms
    WINDOW cell AS (PARTITION BY ref_dt, scope)
)
SELECT *
FROM (PIVOT netted ON scope IN ('all', 'direct', 'indirect', 'generic')
      USING sum(share)::BIGINT AS crns, sum(tot_sale) AS tot_sale, sum(off_sales) AS off_sales,
            sum(onl_sales) AS onl_sales, sum(inc_sale) AS inc_sale,
            sum(inc_sale_online) AS inc_sale_online, sum(inc_sale_offline) AS inc_sale_offline,
            sum(btl_inc_sale) AS btl_inc_sale, any_value(net) AS net_inc_sale
      GROUP BY ref_dt)
JOIN reported_rates USING (ref_dt)
