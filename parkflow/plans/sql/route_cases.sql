-- Incoming mail as cases; the first mailbox rule found in the recipients sets the
-- team, type and priority.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'email' AND op = 'create' AND after['direction'] = 'incoming'),
f AS (SELECT key, ts, after, coalesce(after['recipients'], '') AS r,
             row_number() OVER (PARTITION BY key ORDER BY seq) AS rn FROM e)
SELECT key AS email_key,
       CASE WHEN contains(r, 'feedback@parkmail.example') THEN 'Guest Experience'
            WHEN contains(r, 'info@parkmail.example') THEN 'Guest Experience'
            WHEN contains(r, 'groups@parkmail.example') THEN 'Groups'
            WHEN contains(r, 'events@parkmail.example') THEN 'Events' END AS team,
       CASE WHEN contains(r, 'feedback@parkmail.example') THEN 'Suggestion'
            WHEN contains(r, 'info@parkmail.example') OR contains(r, 'groups@parkmail.example')
              OR contains(r, 'events@parkmail.example') THEN 'Enquiry' END AS case_type,
       CAST(CASE WHEN contains(r, 'feedback@parkmail.example') THEN 4
                 WHEN contains(r, 'info@parkmail.example') OR contains(r, 'groups@parkmail.example')
                   OR contains(r, 'events@parkmail.example') THEN 1 END AS INTEGER) AS priority,
       coalesce(nullif(trim(after['subject']), ''), 'New Enquiry') AS title,
       2 AS origin, ts AS sla_start, lower(trim(after['sender'])) AS customer_email
FROM f WHERE rn = 1
