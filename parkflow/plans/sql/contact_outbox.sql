-- Contact messages: CRM-made (origin absent, empty or crm in any case) or not yet
-- synced (no shop id) contacts with an email or a phone.
WITH e AS (SELECT DISTINCT * FROM change_event WHERE entity = 'contact' AND op IN ('create', 'update')),
m AS (
  SELECT event_id, key, nullif(trim(after['shop_id']), '') AS sid,
         after['origin'] AS origin,
         nullif(trim(after['first_name']), '') AS first_name, nullif(trim(after['last_name']), '') AS last_name,
         nullif(trim(after['email']), '') AS email, nullif(trim(after['phone']), '') AS phone
  FROM e
)
SELECT event_id, key, CASE WHEN sid IS NULL THEN 'create' ELSE 'update' END AS action,
       CASE WHEN sid IS NOT NULL THEN TRY_CAST(sid AS BIGINT) END AS shop_id,
       first_name, last_name, email, phone
FROM m
WHERE (origin IS NULL OR origin = '' OR lower(origin) = 'crm' OR sid IS NULL)
  AND (email IS NOT NULL OR phone IS NOT NULL)
