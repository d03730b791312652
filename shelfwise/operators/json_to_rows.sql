-- Typed lines of every valid basket; values that are not numbers, numeric text or in range are empty.
WITH b AS (SELECT DISTINCT basket_id, basket FROM baskets),
v AS (SELECT basket_id, CASE WHEN json_valid(basket) THEN basket END::JSON AS j FROM b
      WHERE basket IS NOT NULL AND json_valid(basket)),
a AS (SELECT basket_id, CASE WHEN json_type(j) = 'OBJECT' THEN ('[' || j::VARCHAR || ']')::JSON ELSE j END AS j
      FROM v WHERE json_type(j) IN ('OBJECT', 'ARRAY')),
e AS (SELECT basket_id, i + 1 AS line_no, json_extract(j, '$[' || i || ']') AS el
      FROM a, range(json_array_length(j)::BIGINT) t(i)),
f AS (SELECT basket_id, line_no,
             CASE WHEN json_type(el, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.product_id')) AS DECIMAL(38,18)) END AS p,
             CASE WHEN json_type(el, '$.unit') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.unit')) AS DECIMAL(38,18)) END AS u,
             CASE WHEN json_type(el, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.unit_price')) AS DECIMAL(38,18)) END AS pr,
             CASE WHEN json_type(el, '$.unit_price_discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trim(json_extract_string(el, '$.unit_price_discount')) AS DECIMAL(38,18)) END AS d
      FROM e)
SELECT basket_id, line_no::INT AS line_no,
       CASE WHEN p = floor(p) AND p BETWEEN -9223372036854775808 AND 9223372036854775807 THEN p::BIGINT END AS product_id,
       CASE WHEN u = floor(u) AND u BETWEEN -9223372036854775808 AND 9223372036854775807 THEN u::BIGINT END AS unit,
       CASE WHEN abs(round(pr, 4)) <= 999999999999999.9999 THEN round(pr, 4)::DECIMAL(19,4) END AS unit_price,
       CASE WHEN abs(round(d, 4)) <= 999999999999999.9999 THEN round(d, 4)::DECIMAL(19,4) END AS unit_price_discount
FROM f
