-- Price calendar messages on a date, price list or park change made in the CRM,
-- with the date (a UTC time) as a date at UTC+08:00.
WITH e AS (SELECT DISTINCT * FROM change_event
           WHERE entity = 'price_calendar' AND op = 'update' AND after['origin'] = 'crm'
             AND (list_contains(changed, 'date') OR list_contains(changed, 'price_list_id')
                  OR list_contains(changed, 'park_id')))
SELECT event_id, TRY_CAST(trim(after['shop_id']) AS BIGINT) AS shop_id,
       TRY_CAST(trim(after['price_list_id']) AS BIGINT) AS price_list_id,
       TRY_CAST(trim(after['park_id']) AS BIGINT) AS park_id,
       CAST((TRY_CAST(trim(after['date']) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE)
         AS local_date
FROM e
