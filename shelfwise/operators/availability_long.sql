-- Weekly availability by division_department over the full days x listed-pairs grid.
WITH c AS (SELECT code, upper(rtrim(level)) AS lvl, parent_code, name FROM category),
h AS (SELECT g.code AS grp, v.name AS n1, d.name AS n2
      FROM c g LEFT JOIN c s ON s.lvl = 'SEC' AND s.code = g.parent_code
      LEFT JOIN c d ON d.lvl = 'DEP' AND d.code = s.parent_code
      LEFT JOIN c v ON v.lvl = 'DIV' AND v.code = d.parent_code WHERE g.lvl = 'GRP'),
lab AS (SELECT p.product_id, concat_ws('_', trim(h.n1), trim(h.n2)) AS label
        FROM product p LEFT JOIN h ON h.grp = p.grp),
pairs AS (SELECT DISTINCT stores_id, product_id FROM product_range
          WHERE (range IS NULL OR upper(rtrim(range)) = 'R')
            AND product_id IN (SELECT product_id FROM product)
            AND stores_id IN (SELECT stores_id FROM stores)),
days AS (SELECT d::DATE AS day FROM generate_series(DATE '2021-01-01', DATE '2021-06-30', INTERVAL 1 DAY) t(d)),
ranked AS (SELECT scanned_date, stores_id, product_id, coalesce(gap, true) AS gap,
                  row_number() OVER (PARTITION BY scanned_date, stores_id, product_id
                                     ORDER BY (modified_date IS NOT NULL) DESC, modified_date DESC,
                                              coalesce(gap, true) DESC) AS rn
           FROM scanned_gap),
scans AS (SELECT * FROM ranked WHERE rn = 1),
grid AS (SELECT lab.label, lower(upper(rtrim(lab.label))) AS k,
                year(days.day) || '-W-' || lpad(((dayofyear(days.day)
                  + dayofweek(date_trunc('year', days.day)) - 1) // 7 + 1)::VARCHAR, 2, '0') AS period,
                scans.gap
         FROM pairs CROSS JOIN days
         JOIN lab ON lab.product_id = pairs.product_id
         LEFT JOIN scans ON scans.scanned_date = days.day AND scans.stores_id = pairs.stores_id
                        AND scans.product_id = pairs.product_id),
agg AS (SELECT k, period, count(*)::BIGINT AS n, sum(CASE WHEN gap THEN 1 ELSE 0 END)::BIGINT AS g,
               count(gap) AS matched
        FROM grid GROUP BY k, period),
shown AS (SELECT k, min(label COLLATE "binary") AS ObjectName FROM grid GROUP BY k)
SELECT shown.ObjectName, agg.period, agg.n AS pair_days,
       CASE WHEN matched > 0 THEN g END AS gap_days,
       CASE WHEN matched > 0 THEN (((20000 * (n - g) + n) // (2 * n))::DECIMAL(12,0) / 100)::DECIMAL(5,2) END
         AS availability
FROM agg JOIN shown ON shown.k IS NOT DISTINCT FROM agg.k
