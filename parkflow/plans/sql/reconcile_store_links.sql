-- Diff of wanted (shop links of published products) against current (CRM)
-- product-store pairs; the link's own published flag is ignored.
WITH w AS (
  SELECT DISTINCT product_id, other_id AS store_id FROM product_link
  WHERE link_kind = 'store' AND source = 'shop'
    AND product_id IN (SELECT id FROM product WHERE published)
), c AS (
  SELECT DISTINCT product_id, other_id AS store_id FROM product_link
  WHERE link_kind = 'store' AND source = 'crm'
)
SELECT coalesce(w.product_id, c.product_id) AS product_id, coalesce(w.store_id, c.store_id) AS store_id,
  CASE WHEN (SELECT count(*) FROM w) = 0 THEN 'keep'
       WHEN w.product_id IS NOT NULL AND c.product_id IS NOT NULL THEN 'keep'
       WHEN w.product_id IS NOT NULL THEN 'add' ELSE 'remove' END AS action
FROM w FULL OUTER JOIN c ON w.product_id = c.product_id AND w.store_id = c.store_id
