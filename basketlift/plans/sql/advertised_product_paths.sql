SELECT product_id,
       replace(array_to_string(v[1:4], ''), 'Everything else', '') AS pc,
       replace(array_to_string(v[5:7], ''), 'Everything else', '') AS pt
FROM listing_levels
