-- Catalogue size and truncated average listed count per size class, per group.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category),
h AS (SELECT d.parent_code AS div, s.parent_code AS dep, g.parent_code AS sec, g.code AS grp,
             v.name AS DIV_name, d.name AS DEP_name, s.name AS SEC_name, g.name AS GRP_name
      FROM c g LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
      LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
      LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code WHERE g.lvl = 'GRP'),
groups AS (SELECT grp, count(*) AS n FROM product WHERE grp IN (SELECT grp FROM h) GROUP BY grp),
listed AS (SELECT DISTINCT r.stores_id, r.product_id FROM product_range r
           WHERE (r.range IS NULL OR upper(rtrim(r.range)) = 'R')
             AND r.product_id IN (SELECT product_id FROM product)
             AND r.stores_id IN (SELECT stores_id FROM stores)),
per_store AS (SELECT l.stores_id, p.grp, count(*) AS n FROM listed l
              JOIN product p ON p.product_id = l.product_id GROUP BY l.stores_id, p.grp),
cls AS (SELECT stores_id, upper(trim(format_type_2)) AS k FROM stores),
avg_by AS (SELECT ps.grp, cls.k, (sum(ps.n) // count(*))::BIGINT AS a
           FROM per_store ps JOIN cls ON cls.stores_id = ps.stores_id GROUP BY ps.grp, cls.k)
SELECT h.DIV_name, h.DEP_name, h.SEC_name, h.GRP_name, g.n::BIGINT AS number_of_product,
       (SELECT a FROM avg_by WHERE avg_by.grp = g.grp AND k = 'SM') AS number_of_SM,
       (SELECT a FROM avg_by WHERE avg_by.grp = g.grp AND k = 'MM') AS number_of_MM,
       (SELECT a FROM avg_by WHERE avg_by.grp = g.grp AND k = 'HM') AS number_of_HM
FROM groups g JOIN h ON h.grp = g.grp
