-- Availability per store and day over the full days x listed-pairs grid.
WITH pairs AS (SELECT DISTINCT stores_id, product_id FROM product_range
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
agg AS (SELECT pairs.stores_id, days.day AS scanned_date, count(*)::BIGINT AS n,
               sum(CASE WHEN scans.gap THEN 1 ELSE 0 END)::BIGINT AS g, count(scans.gap) AS matched
        FROM pairs CROSS JOIN days
        LEFT JOIN scans ON scans.scanned_date = days.day AND scans.stores_id = pairs.stores_id
                       AND scans.product_id = pairs.product_id
        GROUP BY pairs.stores_id, days.day)
SELECT stores_id, scanned_date, n AS listed, CASE WHEN matched > 0 THEN g END AS gaps,
       CASE WHEN matched > 0 THEN (((20000 * (n - g) + n) // (2 * n))::DECIMAL(12,0) / 100)::DECIMAL(5,2) END
         AS availability
FROM agg
