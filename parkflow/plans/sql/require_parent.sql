-- Pending orders split into ready and held by whether their customer is a contact.
WITH pending AS (
  SELECT DISTINCT entity_id FROM change_log
  WHERE lower(entity_name) = 'order' AND date_sync IS NULL
    AND record_state IN ('Added', 'Updated') AND updated_by_id IS NOT NULL AND updated_by_id <> 0
)
SELECT o.id AS order_id, o.customer_id,
       (o.customer_id IS NULL OR o.customer_id = 0 OR o.customer_id IN
          (SELECT id FROM shop_customer WHERE nullif(trim(email), '') IS NOT NULL)) AS ready
FROM shop_order o WHERE o.id IN (SELECT entity_id FROM pending)
