-- CRM-made updates (origin exactly 'crm') that change a watched field of their entity.
WITH w(entity, fields) AS (VALUES
  ('event_stock', ['quantity', 'used', 'reserved', 'active']),
  ('product', ['state', 'description', 'short_description']),
  ('blackout_range', ['calendar_id', 'name', 'date_from', 'date_to', 'state']),
  ('price_calendar', ['date', 'price_list_id', 'park_id'])
), e AS (SELECT DISTINCT event_id, entity, key, seq, changed FROM change_event
         WHERE op = 'update' AND after['origin'] = 'crm')
SELECT e.event_id, e.entity, e.key, e.seq,
       list_sort(list_distinct(list_filter(e.changed, lambda x: list_contains(w.fields, x)))) AS watched_changed
FROM e JOIN w ON w.entity = e.entity
WHERE len(list_filter(e.changed, lambda x: list_contains(w.fields, x))) > 0
