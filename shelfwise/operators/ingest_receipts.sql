-- Stored lines of accepted baskets with new receipt ids and each basket's rounded total.
WITH b AS (SELECT DISTINCT basket_id, stores_id, sales_date, basket FROM baskets),
c AS (SELECT basket_id, stores_id, sales_date, basket,
             basket IS NOT NULL AND json_valid(basket)
               AND json_type(CASE WHEN json_valid(basket) THEN basket END::JSON) IN ('OBJECT', 'ARRAY') AS ok
      FROM b),
a AS (SELECT basket_id, CASE WHEN json_type(basket::JSON) = 'OBJECT' THEN ('[' || basket || ']')::JSON
                             ELSE basket::JSON END AS j
      FROM c WHERE ok),
e AS (SELECT basket_id, i + 1 AS line_no, json_extract(j, '$[' || i || ']') AS el
      FROM a, range(json_array_length(j)::BIGINT) t(i)),
f AS (SELECT basket_id, line_no,
             coalesce(json_type(el, '$.product_id'), 'NULL') <> 'NULL'
               AND coalesce(json_type(el, '$.unit'), 'NULL') <> 'NULL'
               AND coalesce(json_type(el, '$.unit_price'), 'NULL') <> 'NULL'
               AND coalesce(json_type(el, '$.unit_price_discount'), 'NULL') <> 'NULL' AS present,
             CASE WHEN json_type(el, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.product_id')) AS DECIMAL(38,18)) END AS p,
             CASE WHEN json_type(el, '$.unit') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.unit')) AS DECIMAL(38,18)) END AS u,
             CASE WHEN json_type(el, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN round(TRY_CAST(trim(json_extract_string(el, '$.unit_price')) AS DECIMAL(38,18)), 4) END AS pr,
             CASE WHEN json_type(el, '$.unit_price_discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN round(TRY_CAST(trim(json_extract_string(el, '$.unit_price_discount')) AS DECIMAL(38,18)), 4) END AS d
      FROM e),
g AS (SELECT basket_id, line_no, p, u, pr, d, present,
             present AND NOT (p IS NOT NULL AND p = floor(p) AND p BETWEEN -9223372036854775808 AND 9223372036854775807
                              AND u IS NOT NULL AND u = floor(u) AND u BETWEEN -32768 AND 32767
                              AND pr IS NOT NULL AND pr BETWEEN -214748.3648 AND 214748.3647
                              AND d IS NOT NULL AND d BETWEEN -214748.3648 AND 214748.3647) AS bad,
             coalesce(d < 0 OR d > pr, false) AS bad_discount,
             p IS NULL OR p <> floor(p) OR NOT EXISTS (SELECT 1 FROM product WHERE product_id = p) AS unknown
      FROM f),
per AS (SELECT basket_id, count(*) AS n, bool_or(NOT present) AS m, bool_or(bad) AS bv,
               bool_or(bad_discount) AS bd, bool_or(unknown) AS up
        FROM g GROUP BY basket_id),
r AS (SELECT c.basket_id,
             CASE WHEN c.basket IS NULL THEN 'null_text'
                  WHEN NOT c.ok THEN 'invalid_json'
                  WHEN coalesce(per.n, 0) = 0 THEN 'empty'
                  WHEN c.stores_id NOT IN (SELECT stores_id FROM stores WHERE stores_id IS NOT NULL) THEN 'unknown_store'
                  WHEN per.m THEN 'missing_field'
                  WHEN per.bv THEN 'bad_value'
                  WHEN per.bd THEN 'bad_discount'
                  WHEN per.up THEN 'unknown_product' END AS reason
      FROM c LEFT JOIN per ON per.basket_id = c.basket_id),
acc AS (SELECT c.basket_id, c.stores_id, c.sales_date FROM c JOIN r ON r.basket_id = c.basket_id
        WHERE r.reason IS NULL),
ids AS (SELECT basket_id, (coalesce((SELECT max(sales_id) FROM sales_header), 0)
          + row_number() OVER (ORDER BY sales_date, stores_id, basket_id))::BIGINT AS sales_id
        FROM acc)
SELECT g.basket_id, g.line_no::INT AS line_no, ids.sales_id, acc.stores_id, acc.sales_date,
       g.p::BIGINT AS product_id, g.u::SMALLINT AS unit, g.pr::DECIMAL(10,4) AS unit_price,
       g.d::DECIMAL(10,4) AS unit_price_discount,
       round(sum(g.pr * (1 - g.d) * g.u) OVER (PARTITION BY g.basket_id), 4)::DECIMAL(19,4) AS sub_total
FROM g JOIN acc ON acc.basket_id = g.basket_id JOIN ids ON ids.basket_id = g.basket_id
