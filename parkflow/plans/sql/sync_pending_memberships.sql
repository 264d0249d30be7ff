-- Passes and bookings with pending log entries, and the co-members of the passes written.
WITH entry AS (
  SELECT lower(entity_name) AS entity, entity_id AS id, count(*) AS n FROM membership_log
  WHERE date_sync IS NULL AND record_state IN ('Added', 'Updated') AND updated_by_id <> 0 GROUP BY ALL
), holder AS (
  SELECT lower(trim(email)) AS email, min(id) AS holder_id FROM shop_customer WHERE trim(email) <> '' GROUP BY 1
), pass AS (
  SELECT r.id, c.id AS buyer_id, nullif(lower(trim(r.email)), '') AS email, e.n
  FROM shop_record r JOIN entry e ON e.id = r.id AND e.entity = 'pass' LEFT JOIN shop_customer c ON c.id = r.customer_id
  WHERE r.kind = 'membership_pass'
)
SELECT 'pass' AS kind, id AS source_id, CASE WHEN buyer_id IS NULL THEN 'held' ELSE 'written' END AS outcome, buyer_id,
       CASE WHEN buyer_id IS NULL THEN NULL WHEN p.email IS NULL THEN buyer_id ELSE holder_id END AS holder_id,
       buyer_id IS NOT NULL AND p.email IS NOT NULL AND holder_id IS NULL AS created, CASE WHEN buyer_id IS NULL THEN 0 ELSE n END AS log_ids_acknowledged
FROM pass p LEFT JOIN holder h ON h.email = p.email
UNION ALL
SELECT 'member', r.id, 'written', NULL, NULL, false, coalesce(e.n, 0)
FROM shop_record r JOIN pass p ON p.id = r.pass_id AND p.buyer_id IS NOT NULL LEFT JOIN entry e ON e.id = r.id AND e.entity = 'passmember'
WHERE r.kind = 'pass_member'
UNION ALL
SELECT 'booking', r.id, CASE WHEN r.customer_id IS NULL OR c.id IS NOT NULL THEN 'written' ELSE 'held' END, NULL, NULL, false,
       CASE WHEN r.customer_id IS NULL OR c.id IS NOT NULL THEN e.n ELSE 0 END
FROM shop_record r JOIN entry e ON e.id = r.id AND e.entity = 'passbooking' LEFT JOIN shop_customer c ON c.id = r.customer_id
WHERE r.kind = 'pass_booking'
