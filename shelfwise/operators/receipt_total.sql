-- Lines and rounded total of every distinct receipt.
WITH ln AS (SELECT DISTINCT detail_id, sales_id,
                   coalesce(unit_price * (1 - coalesce(unit_price_discount, 0)) * unit, 0) AS v
            FROM sales_detail)
SELECT h.sales_id, count(ln.detail_id)::BIGINT AS lines,
       coalesce(round(sum(ln.v), 4), 0)::DECIMAL(19,4) AS total
FROM (SELECT DISTINCT sales_id FROM sales_header) h LEFT JOIN ln ON ln.sales_id = h.sales_id
GROUP BY h.sales_id
