-- Sales, gaps and lost sales of every listed product, from 2021-01-01 to 2021-06-30 (181 days).
WITH pairs AS (SELECT DISTINCT stores_id, product_id FROM product_range
               WHERE (range IS NULL OR upper(rtrim(range)) = 'R')
                 AND product_id IN (SELECT product_id FROM product)
                 AND stores_id IN (SELECT stores_id FROM stores)),
gaps AS (SELECT scanned_date AS day, stores_id, product_id
         FROM (SELECT *, row_number() OVER (PARTITION BY scanned_date, stores_id, product_id
                                            ORDER BY (modified_date IS NOT NULL) DESC, modified_date DESC,
                                                     coalesce(gap, true) DESC) AS rn FROM scanned_gap)
         WHERE rn = 1 AND coalesce(gap, true) AND scanned_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'),
heads AS (SELECT DISTINCT ON (sales_id) sales_id, stores_id, sales_date FROM sales_header),
lines AS (SELECT DISTINCT ON (detail_id) * FROM sales_detail),
sold AS (SELECT h.stores_id, l.product_id, h.sales_date AS day, l.unit,
                coalesce(l.unit_price::DECIMAL(10,4) * (1 - coalesce(l.unit_price_discount, 0)::DECIMAL(10,4))
                         * l.unit::DECIMAL(5,0), 0)::DECIMAL(28,8) AS value,
                g.day IS NOT NULL AS missing
         FROM lines l JOIN heads h USING (sales_id)
         LEFT JOIN gaps g ON g.day = h.sales_date AND g.stores_id = h.stores_id AND g.product_id = l.product_id
         WHERE h.sales_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'),
sales AS (SELECT stores_id, product_id, sum(unit) AS units, sum(value) AS value,
                 max(day) FILTER (unit > 0) AS last_sale,
                 coalesce(sum(unit) FILTER (NOT missing), 0) AS shelf_units,
                 coalesce(sum(value) FILTER (NOT missing), 0) AS shelf_value
          FROM sold GROUP BY ALL),
gap_count AS (SELECT stores_id, product_id, count(*) AS gap_days FROM gaps GROUP BY ALL)
SELECT p.stores_id, p.product_id, coalesce(units, 0)::BIGINT AS units, coalesce(value, 0)::DECIMAL(38,8) AS value,
       last_sale, coalesce(gap_days, 0)::BIGINT AS gap_days,
       CASE WHEN coalesce(gap_days, 0) < 181
            THEN coalesce(gap_days, 0) * coalesce(shelf_units, 0)::DOUBLE / (181 - coalesce(gap_days, 0)) END AS lost_units,
       CASE WHEN coalesce(gap_days, 0) < 181
            THEN coalesce(gap_days, 0) * coalesce(shelf_value, 0)::DOUBLE / (181 - coalesce(gap_days, 0)) END AS lost_value
FROM pairs p LEFT JOIN sales USING (stores_id, product_id) LEFT JOIN gap_count USING (stores_id, product_id)
