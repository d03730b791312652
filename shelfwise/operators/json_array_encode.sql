-- Each receipt's lines as a JSON array ordered by detail_id; empty fields left out.
WITH ln AS (SELECT DISTINCT detail_id, sales_id, product_id, unit, unit_price, unit_price_discount
            FROM sales_detail),
obj AS (SELECT sales_id, detail_id,
               '{' || concat_ws(',',
                 CASE WHEN product_id IS NOT NULL THEN '"product_id":' || product_id END,
                 CASE WHEN unit IS NOT NULL THEN '"unit":' || unit END,
                 CASE WHEN unit_price IS NOT NULL THEN '"unit_price":' || unit_price::VARCHAR END,
                 CASE WHEN unit_price_discount IS NOT NULL
                      THEN '"unit_price_discount":' || unit_price_discount::VARCHAR END) || '}' AS o
        FROM ln),
agg AS (SELECT sales_id, '[' || string_agg(o, ',' ORDER BY detail_id) || ']' AS basket
        FROM obj GROUP BY sales_id)
SELECT h.sales_id, h.stores_id, h.sales_date, agg.basket
FROM (SELECT DISTINCT sales_id, stores_id, sales_date FROM sales_header) h
LEFT JOIN agg ON agg.sales_id = h.sales_id
