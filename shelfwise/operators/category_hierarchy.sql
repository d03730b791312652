-- One row per product group with its ancestors' codes and names.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category)
SELECT d.parent_code AS div, s.parent_code AS dep, g.parent_code AS sec, g.code AS grp,
       v.name AS DIV_name, d.name AS DEP_name, s.name AS SEC_name, g.name AS GRP_name
FROM c g
LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code
WHERE g.lvl = 'GRP'
