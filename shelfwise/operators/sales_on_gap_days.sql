-- Products sold on a day their scan said missing.
WITH ranked AS (SELECT scanned_date, stores_id, product_id, coalesce(gap, true) AS gap,
                       row_number() OVER (PARTITION BY scanned_date, stores_id, product_id
                                          ORDER BY (modified_date IS NOT NULL) DESC, modified_date DESC,
                                                   coalesce(gap, true) DESC) AS rn
                FROM scanned_gap),
gaps AS (SELECT scanned_date, stores_id, product_id FROM ranked WHERE rn = 1 AND gap),
hd AS (SELECT DISTINCT sales_id, stores_id, sales_date FROM sales_header),
ln AS (SELECT DISTINCT detail_id, sales_id, product_id, unit FROM sales_detail WHERE unit > 0)
SELECT hd.sales_date, hd.stores_id, ln.product_id, count(*)::BIGINT AS lines, sum(ln.unit)::BIGINT AS units
FROM ln JOIN hd ON hd.sales_id = ln.sales_id
JOIN gaps ON gaps.scanned_date = hd.sales_date AND gaps.stores_id = hd.stores_id
         AND gaps.product_id = ln.product_id
GROUP BY hd.sales_date, hd.stores_id, ln.product_id
