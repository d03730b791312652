-- Row count, key bounds and date range of every business table.
SELECT 'city' AS table_name, count(*) AS rows, count(city_id) AS ids, min(city_id) AS min_id, max(city_id) AS max_id, NULL::DATE AS min_date, NULL::DATE AS max_date FROM city
UNION ALL SELECT 'category', count(*), count(code), min(code), max(code), NULL, NULL FROM category
UNION ALL SELECT 'product_supplier', count(*), count(supplier_id), min(supplier_id), max(supplier_id), NULL, NULL FROM product_supplier
UNION ALL SELECT 'product_brand', count(*), count(brand_id), min(brand_id), max(brand_id), NULL, NULL FROM product_brand
UNION ALL SELECT 'product', count(*), count(product_id), min(product_id), max(product_id), NULL, NULL FROM product
UNION ALL SELECT 'product_price', count(*), count(product_id), min(product_id), max(product_id), NULL, NULL FROM product_price
UNION ALL SELECT 'stores', count(*), count(stores_id), min(stores_id), max(stores_id), NULL, NULL FROM stores
UNION ALL SELECT 'product_range', count(*), count(stores_id), min(stores_id), max(stores_id), NULL, NULL FROM product_range
UNION ALL SELECT 'scanned_gap', count(*), count(stores_id), min(stores_id), max(stores_id), min(scanned_date), max(scanned_date) FROM scanned_gap
UNION ALL SELECT 'sales_header', count(*), count(sales_id), min(sales_id), max(sales_id), min(sales_date), max(sales_date) FROM sales_header
UNION ALL SELECT 'sales_detail', count(*), count(detail_id), min(detail_id), max(detail_id), NULL, NULL FROM sales_detail
