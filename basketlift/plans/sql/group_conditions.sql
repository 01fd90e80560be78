-- Each group's values for the four category levels, the three type levels and the product id.
SELECT group_id, group_text,
       [CASE WHEN contains(group_text, k || ' = "')
             THEN split_part(substr(group_text, instr(group_text, k || ' = "')), '"', 2)
             ELSE '' END
        FOR k IN ['CATEGORY_LEVEL_1', 'CATEGORY_LEVEL_2', 'CATEGORY_LEVEL_3', 'CATEGORY_LEVEL_4',
                  'PRODUCT_TYPE_LEVEL_1', 'PRODUCT_TYPE_LEVEL_2', 'PRODUCT_TYPE_LEVEL_3',
                  'PRODUCT_ID']] AS v
FROM (SELECT DISTINCT product_group_id[7:23] AS group_id, product_group AS group_text
      FROM ad_product_group)
