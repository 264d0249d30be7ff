-- Subscription messages for create and update events that change the email or
-- the subscribed flag, whatever their origin.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'subscription' AND op IN ('create', 'update')
             AND (list_contains(changed, 'email') OR list_contains(changed, 'subscribed')))
SELECT event_id, key, lower(trim(after['email'])) AS email,
       coalesce(after['subscribed'] = 'true', false) AS subscribed
FROM e
