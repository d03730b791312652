-- Listed (store, product) pairs.
SELECT DISTINCT stores_id, product_id FROM product_range
WHERE range IS NULL OR upper(rtrim(range)) = 'R'
