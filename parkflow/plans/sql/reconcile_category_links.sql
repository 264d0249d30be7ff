-- Diff of wanted (shop) against current (CRM) product-category pairs.
WITH w AS (
  SELECT DISTINCT product_id, other_id AS category_id FROM product_link
  WHERE link_kind = 'category' AND source = 'shop' AND product_id IN (SELECT id FROM product)
), c AS (
  SELECT DISTINCT product_id, other_id AS category_id FROM product_link
  WHERE link_kind = 'category' AND source = 'crm'
)
SELECT coalesce(w.product_id, c.product_id) AS product_id, coalesce(w.category_id, c.category_id) AS category_id,
  CASE WHEN (SELECT count(*) FROM w) = 0 THEN 'keep'
       WHEN w.product_id IS NOT NULL AND c.product_id IS NOT NULL THEN 'keep'
       WHEN w.product_id IS NOT NULL THEN 'add' ELSE 'remove' END AS action
FROM w FULL OUTER JOIN c ON w.product_id = c.product_id AND w.category_id = c.category_id
