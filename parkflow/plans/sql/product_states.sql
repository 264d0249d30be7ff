-- Import state: products with a shop store link outside store 1 go live (0), and
-- so do families with such a link themselves or under one of their products.
WITH outside AS (
  SELECT DISTINCT product_id AS id FROM product_link
  WHERE link_kind = 'store' AND source = 'shop' AND other_id <> 1
), via_child AS (
  SELECT DISTINCT p.parent_id AS id FROM product p JOIN outside o ON o.id = p.id
)
SELECT p.id AS product_id,
       CAST(CASE WHEN (p.type = 5 AND p.id IN (SELECT id FROM outside))
                   OR (p.type = 10 AND (p.id IN (SELECT id FROM outside) OR p.id IN (SELECT id FROM via_child)))
                 THEN 0 ELSE 1 END AS INTEGER) AS state
FROM product p
