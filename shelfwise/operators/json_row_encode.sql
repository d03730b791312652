-- JSON image of every price row: keys in column order, two decimals, no spaces.
SELECT product_id, country_id, price,
       '{"product_id":' || product_id || ',"country_id":' || country_id || ',"price":' || price::VARCHAR || '}'
         AS row_json
FROM product_price
