-- Brands as one text and product count per supplier (1 when it has none).
SELECT s.supplier_id, s.supplier_name,
       (SELECT string_agg(trim(b.brand_name), ' -- ' ORDER BY trim(b.brand_name) COLLATE "binary")
        FROM product_brand b WHERE b.supplier_id = s.supplier_id) AS brands,
       greatest((SELECT count(*) FROM product p WHERE p.supplier_id = s.supplier_id), 1)::BIGINT
         AS number_of_product
FROM product_supplier s
