-- Labels of every product and store under each of the nine report dimensions.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category),
h AS (SELECT g.code AS grp, v.name AS n1, d.name AS n2, s.name AS n3, g.name AS n4
      FROM c g LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
      LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
      LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code WHERE g.lvl = 'GRP'),
p AS (SELECT p.product_id, p.product_name, h.n1, h.n2, h.n3, h.n4
      FROM product p LEFT JOIN h ON h.grp = p.grp)
SELECT 'name' AS dimension, product_id AS object_id, trim(product_name) AS label FROM p
UNION ALL SELECT 'dep1', product_id, trim(n1) FROM p
UNION ALL SELECT 'dep2', product_id, concat_ws('_', trim(n1), trim(n2)) FROM p
UNION ALL SELECT 'dep3', product_id, concat_ws('_', trim(n1), trim(n2), trim(n3)) FROM p
UNION ALL SELECT 'dep4', product_id, concat_ws('_', trim(n1), trim(n2), trim(n3), trim(n4)) FROM p
UNION ALL SELECT 'stores_name', stores_id, trim(stores_name) FROM stores
UNION ALL SELECT 'format_type_1', stores_id, trim(format_type_1) FROM stores
UNION ALL SELECT 'format_type_2', stores_id, trim(format_type_2) FROM stores
UNION ALL SELECT 'city_name', s.stores_id, trim(c.city_name_ascii)
  FROM stores s LEFT JOIN city c ON c.city_id = s.city_id
