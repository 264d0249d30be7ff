-- Changes of each member's status over all readable list pages.
WITH member AS (
  SELECT unnest(from_json(body, '{"members": [{"email_address": "VARCHAR", "status": "VARCHAR", "last_changed": "VARCHAR"}]}').members) AS m
  FROM list_page WHERE json_valid(body)
), entry AS (
  SELECT lower(trim(m.email_address)) AS email, try_cast(m.last_changed AS TIMESTAMPTZ) AS changed_on, trim(m.status) AS status FROM member
), single AS (
  SELECT email, changed_on, arg_min(status, (status = 'subscribed', status)) AS status FROM entry
  WHERE email <> '' AND changed_on IS NOT NULL AND status <> '' GROUP BY ALL
), change AS (
  SELECT *, lag(status) OVER (PARTITION BY email ORDER BY changed_on) AS previous_status FROM single
)
SELECT email, changed_on AS valid_from, lead(changed_on) OVER (PARTITION BY email ORDER BY changed_on) AS valid_to, status, previous_status
FROM change WHERE previous_status IS DISTINCT FROM status
