-- Notes and discount usage of the orders that one order sync writes.
WITH written AS (
  SELECT o.id, max(coalesce(o.customer_id, 0)) AS customer_id FROM shop_order o
  WHERE o.id IN (SELECT entity_id FROM change_log WHERE lower(entity_name) = 'order' AND date_sync IS NULL
                 AND record_state IN ('Added', 'Updated') AND updated_by_id <> 0)
    AND (coalesce(o.customer_id, 0) = 0
         OR o.customer_id IN (SELECT id FROM shop_customer WHERE nullif(trim(email), '') IS NOT NULL))
  GROUP BY o.id
)
SELECT DISTINCT CASE r.kind WHEN 'order_note' THEN 'note' ELSE 'usage' END AS kind, r.id AS source_id, r.order_id,
       CASE WHEN r.kind = 'order_note' THEN coalesce(r.note, '') END AS text,
       CASE WHEN r.kind = 'order_note' THEN coalesce(r.display_to_customer, false) END AS display_to_customer,
       CASE WHEN r.kind = 'discount_usage' AND r.discount_id > 0 THEN r.discount_id END AS discount_id, r.created_on
FROM shop_record r JOIN written w ON w.id = r.order_id
WHERE r.kind = 'discount_usage' OR (r.kind = 'order_note' AND r.id > 0 AND w.customer_id <> 0)
