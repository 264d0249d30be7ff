-- Each distinct subscriber email linked to the least-id customer contact with it,
-- or a new contact keyed by the stable GUID of 'Contact:' + email.
WITH contacts AS (
  SELECT nullif(lower(trim(email)), '') AS email, min(id) AS customer_id FROM shop_customer
  WHERE nullif(lower(trim(email)), '') IS NOT NULL GROUP BY 1
), emails AS (
  SELECT DISTINCT nullif(lower(trim(email)), '') AS email FROM subscription
  WHERE nullif(lower(trim(email)), '') IS NOT NULL
), keyed AS (
  SELECT e.email, c.customer_id IS NULL AS created,
         md5(CASE WHEN c.customer_id IS NULL THEN 'Contact:' || e.email
                  ELSE 'Contact' || CAST(c.customer_id AS VARCHAR) END) AS m
  FROM emails e LEFT JOIN contacts c ON c.email = e.email
)
SELECT email,
       substr(m, 7, 2) || substr(m, 5, 2) || substr(m, 3, 2) || substr(m, 1, 2) || '-' ||
       substr(m, 11, 2) || substr(m, 9, 2) || '-' || substr(m, 15, 2) || substr(m, 13, 2) || '-' ||
       substr(m, 17, 4) || '-' || substr(m, 21, 12) AS contact_id,
       created
FROM keyed
