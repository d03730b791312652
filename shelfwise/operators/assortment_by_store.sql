-- Listed and delisted counts per store and product group.
WITH pairs AS (
  SELECT stores_id, product_id,
         bool_or(range IS NULL OR upper(rtrim(range)) = 'R') AS l,
         bool_or(upper(rtrim(range)) = 'D') AS d
  FROM product_range GROUP BY stores_id, product_id),
known AS (
  SELECT p.stores_id, pr.grp, p.l, (NOT p.l AND coalesce(p.d, false)) AS dl
  FROM pairs p JOIN product pr ON pr.product_id = p.product_id
  WHERE p.stores_id IN (SELECT stores_id FROM stores))
SELECT stores_id, grp, sum(CASE WHEN l THEN 1 ELSE 0 END)::BIGINT AS listed,
       sum(CASE WHEN dl THEN 1 ELSE 0 END)::BIGINT AS delisted
FROM known WHERE l OR dl GROUP BY stores_id, grp
