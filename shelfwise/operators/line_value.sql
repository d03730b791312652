-- Exact value of every distinct receipt line.
SELECT DISTINCT detail_id, sales_id,
       coalesce(unit_price * (1 - coalesce(unit_price_discount, 0)) * unit, 0)::DECIMAL(28,8) AS sales_value
FROM sales_detail
