-- Blackout range messages of CRM-made changes: create, update, or delete when the
-- state turns 1; an edit takes priority over a deletion.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'blackout_range' AND op IN ('create', 'update') AND after['origin'] = 'crm'),
a AS (
  SELECT event_id, key, after,
         CASE WHEN op = 'create' OR nullif(trim(after['shop_id']), '') IS NULL THEN 'create'
              WHEN list_contains(changed, 'name') OR list_contains(changed, 'date_from')
                OR list_contains(changed, 'date_to') OR list_contains(changed, 'calendar_id') THEN 'update'
              WHEN list_contains(changed, 'state') AND coalesce(after['state'] = '1', false) THEN 'delete'
         END AS action
  FROM e
)
SELECT event_id, key, action, TRY_CAST(trim(after['shop_id']) AS BIGINT) AS shop_id,
       TRY_CAST(trim(after['calendar_id']) AS BIGINT) AS calendar_id,
       CASE WHEN regexp_full_match(trim(after['date_from']), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(after['date_from']), '%Y-%m-%d') AS DATE) END AS date_from,
       CASE WHEN regexp_full_match(trim(after['date_to']), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(trim(after['date_to']), '%Y-%m-%d') AS DATE) END AS date_to
FROM a WHERE action IS NOT NULL
