-- Product states after successful pushes and a bulk publish of products under revision (state 3).
WITH p AS (
  SELECT key, op, ts, TRY_CAST(trim(after['state']) AS INTEGER) AS state_before
  FROM change_event WHERE entity = 'product'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC, event_id DESC) = 1
), r AS (
  SELECT c.key, coalesce(c.after['published'] = 'true', false) AS published
  FROM crm_event c JOIN p ON p.key = c.key AND c.ts > p.ts
  WHERE c.entity = 'product_push' AND c.after['success'] = 'true'
  QUALIFY row_number() OVER (PARTITION BY c.key ORDER BY c.ts DESC, c.event_id DESC) = 1
)
SELECT p.key AS product_key, state_before,
       CASE WHEN published THEN 0 WHEN NOT published THEN 2 WHEN state_before = 3 THEN 0 ELSE state_before END AS state,
       CASE WHEN published IS NOT NULL THEN 'push' WHEN state_before = 3 THEN 'bulk publish' ELSE 'unchanged' END AS reason
FROM p LEFT JOIN r ON r.key = p.key WHERE p.op <> 'delete'
