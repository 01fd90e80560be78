SELECT group_id, group_text,
       replace(array_to_string(v[1:4], ''), 'Everything else', '') AS pc,
       replace(array_to_string(v[5:7], ''), 'Everything else', '') AS pt,
       replace(v[8], 'Everything else', '') AS product_id
FROM group_conditions
