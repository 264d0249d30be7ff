-- Pending product entries split into inserts and updates.
SELECT entity_id AS product_id,
       bool_or(record_state = 'Added') AS added,
       bool_or(record_state = 'Updated') AS updated
FROM change_log
WHERE lower(entity_name) = 'product' AND date_sync IS NULL
  AND record_state IN ('Added', 'Updated')
  AND updated_by_id IS NOT NULL AND updated_by_id NOT IN (0, 9001)
  AND entity_id IN (SELECT id FROM product)
GROUP BY entity_id
