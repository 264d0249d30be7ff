-- Distinct tag (1..30) and category (1..15) ids per product, numerically sorted
-- and comma-joined; only shop links whose product exists count.
SELECT l.product_id, l.link_kind,
       array_to_string(list_sort(list(DISTINCT l.other_id)), ',') AS ids
FROM product_link l
WHERE l.source = 'shop'
  AND ((l.link_kind = 'tag' AND l.other_id BETWEEN 1 AND 30)
       OR (l.link_kind = 'category' AND l.other_id BETWEEN 1 AND 15))
  AND l.product_id IN (SELECT id FROM product)
GROUP BY l.product_id, l.link_kind
