-- New contacts without email or phone, or whose email belongs to another contact
-- that is synced with the shop (latest image with a shop id).
WITH e AS (SELECT DISTINCT * FROM change_event WHERE entity = 'contact'),
created AS (
  SELECT key, after, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM e WHERE op = 'create'
), latest AS (
  SELECT key, op, after, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM e
), known AS (
  SELECT key, nullif(lower(trim(after['email'])), '') AS email FROM latest
  WHERE rn = 1 AND op <> 'delete' AND nullif(trim(after['shop_id']), '') IS NOT NULL
), cand AS (
  SELECT key, nullif(lower(trim(after['email'])), '') AS email, nullif(trim(after['phone']), '') AS phone
  FROM created WHERE rn = 1
), r AS (
  SELECT c.key,
         CASE WHEN c.email IS NULL AND c.phone IS NULL THEN 'email or phone required'
              WHEN EXISTS (SELECT 1 FROM known k WHERE k.email = c.email AND k.key <> c.key) THEN 'email in use'
         END AS reason
  FROM cand c
)
SELECT key, reason FROM r WHERE reason IS NOT NULL
