-- Recorded amount against the total of the receipt's lines.
WITH ln AS (SELECT DISTINCT detail_id, sales_id,
                   coalesce(unit_price * (1 - coalesce(unit_price_discount, 0)) * unit, 0) AS v
            FROM sales_detail),
t AS (SELECT h.sales_id, coalesce(round(sum(ln.v), 4), 0)::DECIMAL(19,4) AS total
      FROM (SELECT DISTINCT sales_id FROM sales_header) h LEFT JOIN ln ON ln.sales_id = h.sales_id
      GROUP BY h.sales_id),
hd AS (SELECT DISTINCT sales_id, stores_id, sales_date, sub_total FROM sales_header)
SELECT hd.sales_id, hd.stores_id, hd.sales_date, hd.sub_total AS recorded, t.total AS computed,
       (hd.sub_total - t.total)::DECIMAL(20,4) AS difference
FROM hd JOIN t ON t.sales_id = hd.sales_id
