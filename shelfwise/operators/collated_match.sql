-- Product names equal to another ignoring case and trailing blanks.
WITH k AS (SELECT product_id, product_name, lower(upper(rtrim(product_name))) AS k FROM product),
g AS (SELECT k, min(product_name COLLATE "binary") AS shown_name, count(*)::BIGINT AS group_size
      FROM k GROUP BY k HAVING count(*) > 1)
SELECT k.product_id, k.product_name, g.shown_name, g.group_size FROM k JOIN g ON g.k = k.k
