SELECT group_id, group_text, product_id FROM product_group_paths WHERE product_id != ''
UNION
SELECT g.group_id, g.group_text, p.product_id
FROM product_group_paths g
JOIN advertised_product_paths p
  ON (g.pc != '' AND contains(p.pc, g.pc)) OR (g.pt != '' AND contains(p.pt, g.pt))
WHERE g.product_id = ''
