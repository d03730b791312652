-- Empty values that the declared defaults fill.
SELECT 'product_range' AS table_name, 'range' AS column_name, count(*) FILTER (WHERE range IS NULL) AS filled FROM product_range
UNION ALL SELECT 'scanned_gap', 'gap', count(*) FILTER (WHERE gap IS NULL) FROM scanned_gap
UNION ALL SELECT 'scanned_gap', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM scanned_gap
UNION ALL SELECT 'sales_header', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM sales_header
UNION ALL SELECT 'sales_detail', 'unit_price_discount', count(*) FILTER (WHERE unit_price_discount IS NULL) FROM sales_detail
UNION ALL SELECT 'sales_detail', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM sales_detail
