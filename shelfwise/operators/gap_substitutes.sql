-- Sales of products of one group on days when another of them was missing, 2021-01-01 to 2021-06-30.
WITH pairs AS (SELECT DISTINCT stores_id, product_id, grp FROM product_range JOIN product USING (product_id)
               WHERE (range IS NULL OR upper(rtrim(range)) = 'R')
                 AND stores_id IN (SELECT stores_id FROM stores)),
scans AS (SELECT * FROM scanned_gap WHERE scanned_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'),
days AS (SELECT DISTINCT stores_id, scanned_date AS day FROM scans),
gaps AS (SELECT scanned_date AS day, stores_id, product_id
         FROM (SELECT *, row_number() OVER (PARTITION BY scanned_date, stores_id, product_id
                                            ORDER BY (modified_date IS NOT NULL) DESC, modified_date DESC,
                                                     coalesce(gap, true) DESC) AS rn FROM scans)
         WHERE rn = 1 AND coalesce(gap, true)),
heads AS (SELECT DISTINCT ON (sales_id) sales_id, stores_id, sales_date AS day FROM sales_header),
lines AS (SELECT DISTINCT ON (detail_id) * FROM sales_detail),
sold AS (SELECT stores_id, product_id, day, sum(unit) AS units FROM lines JOIN heads USING (sales_id) GROUP BY ALL),
shelf AS (SELECT p.*, d.day, g.day IS NOT NULL AS missing, coalesce(s.units, 0) AS units
          FROM pairs p JOIN days d USING (stores_id)
          LEFT JOIN gaps g ON (g.stores_id, g.product_id, g.day) = (p.stores_id, p.product_id, d.day)
          LEFT JOIN sold s ON (s.stores_id, s.product_id, s.day) = (p.stores_id, p.product_id, d.day)),
met AS (SELECT a.product_id, b.product_id AS substitute_id, count(*) FILTER (a.missing) AS days_missing,
               count(*) FILTER (NOT a.missing) AS days_present,
               coalesce(sum(b.units) FILTER (a.missing), 0)::BIGINT AS units_missing,
               coalesce(sum(b.units) FILTER (NOT a.missing), 0)::BIGINT AS units_present
        FROM shelf a JOIN shelf b ON a.stores_id = b.stores_id AND a.day = b.day AND a.grp = b.grp
                                 AND a.product_id <> b.product_id AND NOT b.missing
        GROUP BY ALL)
SELECT *, CASE WHEN units_present <> 0
               THEN (units_missing / days_missing) / (units_present / days_present) END AS uplift
FROM met WHERE days_missing > 0 AND days_present > 0
