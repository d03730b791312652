-- Pairs of products on at least a thousandth of all receipts.
WITH items AS (SELECT DISTINCT sales_id, product_id FROM sales_detail WHERE unit > 0),
n AS (SELECT count(DISTINCT sales_id) AS receipts FROM items),
single AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_both
          FROM items a JOIN items b ON a.sales_id = b.sales_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, a.c AS receipts_a, b.c AS receipts_b, receipts_both,
       receipts_both::DOUBLE * receipts / (a.c::DOUBLE * b.c) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b CROSS JOIN n
WHERE receipts_both * 1000 >= receipts
