-- Publish messages on a state change and description messages on a description
-- change of CRM-made product updates; a missing shop id is an error.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'product' AND op = 'update' AND after['origin'] = 'crm'),
b AS (SELECT event_id, changed, after, TRY_CAST(trim(after['shop_id']) AS BIGINT) AS shop_id,
             CASE WHEN nullif(trim(after['shop_id']), '') IS NULL THEN 'error' ELSE 'ok' END AS status
      FROM e)
SELECT event_id, 'publish' AS message, shop_id, coalesce(after['state'] = '0', false) AS publish,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS short_description, status
FROM b WHERE list_contains(changed, 'state')
UNION ALL
SELECT event_id, 'description', shop_id, CAST(NULL AS BOOLEAN), after['description'], after['short_description'], status
FROM b WHERE list_contains(changed, 'description') OR list_contains(changed, 'short_description')
