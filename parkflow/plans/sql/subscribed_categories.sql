-- Per customer email, the trimmed category codes of its active subscriptions in
-- id order, repeats kept.
WITH s AS (
  SELECT nullif(lower(trim(email)), '') AS email, id, nullif(trim(category), '') AS code
  FROM subscription WHERE active
)
SELECT email, string_agg(code, ',' ORDER BY id) AS categories
FROM s
WHERE email IS NOT NULL AND code IS NOT NULL
  AND email IN (SELECT nullif(lower(trim(email)), '') FROM shop_customer)
GROUP BY email
