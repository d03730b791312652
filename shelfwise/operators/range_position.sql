-- Position of each listed product among its store's listed products.
WITH l AS (SELECT DISTINCT stores_id, product_id FROM product_range
           WHERE range IS NULL OR upper(rtrim(range)) = 'R')
SELECT stores_id, product_id,
       row_number() OVER (PARTITION BY stores_id ORDER BY product_id)::BIGINT AS rw_number
FROM l
