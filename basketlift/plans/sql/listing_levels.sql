SELECT DISTINCT coalesce(product_id, '') AS product_id,
       [coalesce(x, '') FOR x IN [
           product_category_level1, product_category_level2, product_category_level3,
           product_category_level4, product_type_level1, product_type_level2, product_type_level3
       ]] AS v
FROM product_advertised
