-- Expected sales of products that a store does not list, judged from 2021-01-01 to 2021-06-30.
WITH pairs AS (SELECT DISTINCT stores_id, product_id FROM product_range
               WHERE (range IS NULL OR upper(rtrim(range)) = 'R')
                 AND product_id IN (SELECT product_id FROM product)
                 AND stores_id IN (SELECT stores_id FROM stores)),
heads AS (SELECT DISTINCT ON (sales_id) sales_id, stores_id FROM sales_header
          WHERE sales_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'),
lines AS (SELECT DISTINCT ON (detail_id) * FROM sales_detail),
sold AS (SELECT stores_id, product_id, sum(unit) AS units FROM lines JOIN heads USING (sales_id) GROUP BY ALL),
totals AS (SELECT s.stores_id, coalesce(sum(units), 0) AS total
           FROM (SELECT DISTINCT stores_id FROM stores) s LEFT JOIN sold USING (stores_id) GROUP BY ALL),
elsewhere AS (SELECT product_id, count(*) AS stores_listing, coalesce(sum(units), 0) AS units, sum(total) AS total
              FROM pairs LEFT JOIN sold USING (stores_id, product_id) JOIN totals USING (stores_id) GROUP BY ALL)
SELECT t.stores_id, e.product_id, e.stores_listing,
       CASE WHEN e.total <> 0 THEN e.units::DOUBLE / e.total::DOUBLE * t.total::DOUBLE END AS expected_units
FROM totals t, elsewhere e
WHERE NOT EXISTS (FROM pairs p WHERE p.stores_id = t.stores_id AND p.product_id = e.product_id)
