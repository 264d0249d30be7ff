-- Outgoing mail with a non-blank body from an allowed sender, as published
-- articles from the first qualifying event of each email.
WITH e AS (SELECT DISTINCT * FROM change_event WHERE entity = 'email' AND op IN ('create', 'update')),
q AS (
  SELECT key, seq, after['subject'] AS subject, after['body'] AS body,
         row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM e
  WHERE after['direction'] = 'outgoing' AND nullif(trim(after['body']), '') IS NOT NULL
    AND coalesce(lower(trim(after['sender'])) <> 'noreply@parkmail.example', true)
    AND ((op = 'create' AND coalesce(after['status'] <> 'Draft', true))
         OR (op = 'update' AND coalesce(after['status'] = 'Sent', false)))
)
SELECT key AS email_key, trim(subject) AS title, replace(trim(subject), ' ', ',') AS keywords, body,
       'published' AS state
FROM q WHERE rn = 1
