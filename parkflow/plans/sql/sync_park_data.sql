-- Records of stock and calendars with pending changes; a blackout calendar counts its ranges and products too.
WITH entry AS (
  SELECT lower(entity_name) AS entity, entity_id AS source_id, count(*) AS log_ids_acknowledged FROM change_log
  WHERE date_sync IS NULL AND record_state IN ('Added', 'Updated') AND updated_by_id <> 0
    AND (lower(entity_name) IN ('pricecalendar', 'blackoutcalendar') OR lower(entity_name) = 'eventstock' AND updated_by_id <> 9001)
  GROUP BY ALL
), part AS (
  SELECT calendar_id, count(*) AS parts FROM shop_record WHERE kind IN ('blackout_range', 'blackout_product') GROUP BY ALL
)
SELECT entity, source_id, 1 + CASE WHEN entity = 'blackoutcalendar' THEN coalesce(parts, 0) ELSE 0 END AS records, log_ids_acknowledged
FROM entry JOIN shop_record r ON r.id = source_id AND replace(r.kind, '_', '') = entity LEFT JOIN part ON part.calendar_id = source_id
