-- Each product with its category names, brand and own supplier.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category)
SELECT p.product_id, p.product_name, v.name AS DIV_name, d.name AS DEP_name,
       s.name AS SEC_name, g.name AS GRP_name, b.brand_name, su.supplier_name
FROM product p
LEFT JOIN c g ON g.lvl = 'GRP' AND g.code = p.grp
LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code
LEFT JOIN product_brand b ON b.brand_id = p.brand_id
LEFT JOIN product_supplier su ON su.supplier_id = p.supplier_id
