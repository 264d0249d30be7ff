-- Label of each current case: the set type flags, in a fixed order, joined by ', '.
WITH e AS (SELECT DISTINCT * FROM change_event WHERE entity = 'service_case'),
latest AS (
  SELECT key, op, after, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM e
)
SELECT key AS case_key,
       concat_ws(', ',
         CASE WHEN after['enquiry'] = 'true' THEN 'Enquiry' END,
         CASE WHEN after['complaint'] = 'true' THEN 'Complaint' END,
         CASE WHEN after['suggestion'] = 'true' THEN 'Suggestion' END,
         CASE WHEN after['compliment'] = 'true' THEN 'Compliment' END) AS label
FROM latest WHERE rn = 1 AND op <> 'delete'
