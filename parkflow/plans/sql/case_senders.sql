-- The contact of each mailed case's sender: the least-id customer with that email, else a new one per email.
WITH contacts AS (
  SELECT lower(trim(email)) AS email, min(id) AS customer_id FROM shop_customer
  WHERE nullif(trim(email), '') IS NOT NULL GROUP BY 1
), cases AS (
  SELECT key AS email_key, nullif(lower(trim(arg_min(after, seq)['sender'])), '') AS email FROM change_event
  WHERE entity = 'email' AND op = 'create' AND after['direction'] = 'incoming' GROUP BY key
), keyed AS (
  SELECT c.*, c.email IS NOT NULL AND k.customer_id IS NULL AS created,
         md5(CASE WHEN k.customer_id IS NULL THEN 'Contact:' || c.email ELSE 'Contact' || k.customer_id END) AS m
  FROM cases c LEFT JOIN contacts k ON k.email = c.email
)
SELECT email_key, email,
       substr(m, 7, 2) || substr(m, 5, 2) || substr(m, 3, 2) || substr(m, 1, 2) || '-' ||
       substr(m, 11, 2) || substr(m, 9, 2) || '-' || substr(m, 15, 2) || substr(m, 13, 2) || '-' ||
       substr(m, 17, 4) || '-' || substr(m, 21, 12) AS contact_id, created
FROM keyed
