SELECT *, EXISTS (SELECT 1 FROM product_group_products WHERE group_id = segment) AS is_product
FROM resolved_clicks
