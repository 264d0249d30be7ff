-- Messages for blackout calendars (create, update) and their product links (create, delete) made in the CRM.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM crm_event WHERE NOT coalesce(list_contains(changed, 'api_response'), false)),
m AS (
  SELECT event_id, entity, op AS action,
         CASE WHEN op = 'update' THEN TRY_CAST(trim(after['shop_id']) AS BIGINT) END AS shop_id,
         NULL::BIGINT AS calendar_id, NULL::BIGINT AS product_id, after['name'] AS name, after['remarks'] AS remarks
  FROM e WHERE entity = 'blackout_calendar' AND op IN ('create', 'update') AND after['origin'] = 'crm'
    AND (list_contains(changed, 'name') OR list_contains(changed, 'remarks'))
  UNION ALL
  SELECT event_id, entity, 'create', NULL, TRY_CAST(trim(after['calendar_id']) AS BIGINT),
         TRY_CAST(trim(after['product_id']) AS BIGINT), NULL, NULL
  FROM e WHERE entity = 'blackout_product' AND op = 'create' AND after['origin'] = 'crm'
  UNION ALL
  SELECT event_id, entity, 'delete', TRY_CAST(trim(before['shop_id']) AS BIGINT), NULL, NULL, NULL, NULL
  FROM e WHERE entity = 'blackout_product' AND op = 'update' AND before['origin'] = 'crm'
    AND list_contains(changed, 'state') AND after['state'] = '1'
)
SELECT *, CASE WHEN action = 'create' OR coalesce(shop_id, 0) > 0 THEN 'ok' ELSE 'error' END AS status FROM m
