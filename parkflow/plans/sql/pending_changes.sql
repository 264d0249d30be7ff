-- Keys of current source rows with pending Added/Updated entries from a real writer.
WITH pending AS (
  SELECT lower(entity_name) AS entity, entity_id, id
  FROM change_log
  WHERE date_sync IS NULL AND record_state IN ('Added', 'Updated')
    AND updated_by_id IS NOT NULL AND updated_by_id <> 0
    AND NOT (lower(entity_name) = 'product' AND updated_by_id = 9001)
), keyed AS (
  SELECT entity, entity_id AS source_id, count(*) AS pending_entries,
         min(id) AS first_log_id, max(id) AS last_log_id
  FROM pending GROUP BY entity, entity_id
)
SELECT * FROM keyed k WHERE
  (entity = 'order' AND source_id IN (SELECT id FROM shop_order)) OR
  (entity = 'customer' AND source_id IN (SELECT id FROM shop_customer)) OR
  (entity = 'product' AND source_id IN (SELECT id FROM product)) OR
  (entity = 'newslettersubscription' AND source_id IN (SELECT id FROM subscription))
