-- Catalogue rows as CRM families (type 10) and products (type 5).
SELECT p.id AS source_id, CASE WHEN p.type = 5 THEN 'product' ELSE 'family' END AS kind,
       CASE WHEN p.type = 5 THEN f.id END AS parent_id,
       trim(p.name) AS name,
       CASE WHEN p.price > 0 THEN p.price END AS price,
       CASE WHEN p.stock > 0 THEN p.stock END AS stock,
       p.type = 5 AS cleared,
       CASE WHEN CAST(p.sales_from AS DATE) <> DATE '1900-01-01' THEN p.sales_from END AS sales_from,
       CASE WHEN CAST(p.sales_to AS DATE) <> DATE '1900-01-01' THEN p.sales_to END AS sales_to,
       p.published
FROM product p
LEFT JOIN product f ON f.id = p.parent_id AND f.type = 10
WHERE p.type IN (5, 10)
