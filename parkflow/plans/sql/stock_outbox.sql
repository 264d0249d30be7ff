-- Quantity deltas and active-flag changes of event stock made in the CRM.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'event_stock' AND op = 'update' AND after['origin'] = 'crm')
SELECT event_id, 'adjust' AS message, key, TRY_CAST(trim(after['shop_id']) AS BIGINT) AS shop_id,
       TRY_CAST(trim(after['quantity']) AS BIGINT) - TRY_CAST(trim(before['quantity']) AS BIGINT) AS delta,
       CAST(NULL AS BOOLEAN) AS active
FROM e WHERE list_contains(changed, 'quantity')
UNION ALL
SELECT event_id, 'state', key, TRY_CAST(trim(after['shop_id']) AS BIGINT), NULL,
       coalesce(after['active'] = 'true', false)
FROM e WHERE list_contains(changed, 'active')
