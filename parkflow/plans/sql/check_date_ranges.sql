-- Current blackout ranges failing a date check on 2024-06-01, with the first failure.
WITH e AS (SELECT DISTINCT * FROM change_event WHERE entity = 'blackout_range'),
latest AS (SELECT key, op, after, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM e),
r AS (
  SELECT key,
         CASE WHEN regexp_full_match(trim(after['date_from']), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(after['date_from']), '%Y-%m-%d') AS DATE) END AS d_from,
         CASE WHEN regexp_full_match(trim(after['date_to']), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(after['date_to']), '%Y-%m-%d') AS DATE) END AS d_to
  FROM latest WHERE rn = 1 AND op <> 'delete'
)
SELECT key,
       CASE WHEN d_from IS NULL OR d_to IS NULL THEN 'invalid date'
            WHEN d_from < DATE '2024-06-01' THEN 'start in the past'
            WHEN d_to < DATE '2024-06-01' THEN 'end in the past'
            WHEN d_to < d_from THEN 'end before start' END AS reason
FROM r
WHERE d_from IS NULL OR d_to IS NULL OR d_from < DATE '2024-06-01' OR d_to < DATE '2024-06-01' OR d_to < d_from
