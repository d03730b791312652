-- Weekly units and value by division_department_section, January to June 2021.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category),
h AS (SELECT g.code AS grp, v.name AS n1, d.name AS n2, s.name AS n3
      FROM c g LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
      LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
      LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code WHERE g.lvl = 'GRP'),
lab AS (SELECT p.product_id, concat_ws('_', trim(h.n1), trim(h.n2), trim(h.n3)) AS label
        FROM product p LEFT JOIN h ON h.grp = p.grp),
hd AS (SELECT DISTINCT sales_id, stores_id, sales_date FROM sales_header
       WHERE sales_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
         AND stores_id IN (SELECT stores_id FROM stores)),
ln AS (SELECT DISTINCT detail_id, sales_id, product_id, unit, unit_price, unit_price_discount
       FROM sales_detail WHERE product_id IN (SELECT product_id FROM product)),
x AS (SELECT lab.label, lower(upper(rtrim(lab.label))) AS k,
             year(hd.sales_date) || '-W-' || lpad(((dayofyear(hd.sales_date)
               + dayofweek(date_trunc('year', hd.sales_date)) - 1) // 7 + 1)::VARCHAR, 2, '0') AS period,
             ln.unit,
             round(coalesce(ln.unit_price * (1 - coalesce(ln.unit_price_discount, 0)) * ln.unit, 0), 4) AS v
      FROM ln JOIN hd ON hd.sales_id = ln.sales_id JOIN lab ON lab.product_id = ln.product_id),
g AS (SELECT k, period, sum(unit)::BIGINT AS units, sum(v)::DECIMAL(29,4) AS value FROM x GROUP BY k, period),
shown AS (SELECT k, min(label COLLATE "binary") AS ObjectName FROM x GROUP BY k)
SELECT shown.ObjectName, g.period, g.units, g.value FROM g JOIN shown ON shown.k IS NOT DISTINCT FROM g.k
