WITH path_groups AS (
    SELECT group_id, group_text, [x NOT IN ('', 'Everything else') FOR x IN v[1:7]] AS used, v
    FROM group_conditions
    WHERE replace(v[8], 'Everything else', '') = ''
), hits AS (
    SELECT group_id, group_text, product_id, true AS by_level
    FROM path_groups g
    JOIN listing_levels p ON list_bool_and([NOT used[i] OR g.v[i] = p.v[i] FOR i IN range(1, 8)])
    WHERE list_bool_or(used)
    UNION ALL
    SELECT p.*, false
    FROM product_group_products p
    JOIN path_groups g ON g.group_id IS NOT DISTINCT FROM p.group_id AND g.group_text = p.group_text
)
SELECT group_id, group_text, product_id, bool_or(by_level) AS is_strict, bool_or(NOT by_level) AS is_loose
FROM hits
GROUP BY ALL
