-- A product may be published when it has no parent (null or 0) or its parent
-- exists and is published (state 0).
SELECT p.id AS product_id,
       (p.parent_id IS NULL OR p.parent_id = 0 OR coalesce(parent.published, false)) AS may_publish
FROM product p
LEFT JOIN product parent ON parent.id = p.parent_id
