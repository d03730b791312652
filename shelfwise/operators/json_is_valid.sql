-- Whether each basket's text is one strict JSON object or array.
SELECT basket_id,
       CASE WHEN basket IS NULL THEN NULL
            WHEN NOT json_valid(basket) THEN false
            ELSE json_type(CASE WHEN json_valid(basket) THEN basket END::JSON) IN ('OBJECT', 'ARRAY')
       END AS is_valid
FROM (SELECT DISTINCT basket_id, basket FROM baskets)
