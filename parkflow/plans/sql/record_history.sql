-- Versions of every CRM record with their validity and the fields whose values differ.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_event),
v AS (SELECT *, max(ts) OVER (PARTITION BY entity, key ORDER BY seq, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_from FROM e),
f AS (SELECT event_id, list_sort(list(DISTINCT name)) AS names
      FROM (SELECT event_id, before, after,
                   unnest(list_concat(coalesce(map_keys(before), []), coalesce(map_keys(after), []))) AS name FROM e)
      WHERE before[name] IS DISTINCT FROM after[name] GROUP BY event_id)
SELECT v.event_id, entity, key, seq, op, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(v.event_id) OVER w IS NULL AND op <> 'delete' AS current, coalesce(names, []) AS fields_changed
FROM v LEFT JOIN f ON f.event_id = v.event_id
WINDOW w AS (PARTITION BY entity, key ORDER BY seq, v.event_id)
