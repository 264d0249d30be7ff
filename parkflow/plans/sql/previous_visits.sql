-- Earlier park and campaign visits of each reportable order's buyer.
WITH o AS (
  SELECT o.id AS order_id, o.store_id, nullif(lower(trim(c.email)), '') AS email
  FROM shop_order o LEFT JOIN shop_customer c ON c.id = o.customer_id
  WHERE o.status IN (20, 30)
), n AS (
  SELECT email, count(*) AS n, count(*) FILTER (WHERE store_id = 4) AS l
  FROM o WHERE email IS NOT NULL GROUP BY email
)
SELECT o.order_id, o.email,
  coalesce(CASE WHEN l > 0 THEN n - l ELSE n - 1 END, 0) AS park_visits,
  coalesce(greatest(l - 1, 0), 0) AS campaign_visits
FROM o LEFT JOIN n USING (email)
