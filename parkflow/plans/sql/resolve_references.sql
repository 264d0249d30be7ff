-- Each order's shop customer translated to its CRM contact id: the stable GUID of
-- 'Contact' + id (MD5 laid out as a .NET GUID) for customers with an email.
WITH contacts AS (
  SELECT id AS customer_id, md5('Contact' || CAST(id AS VARCHAR)) AS m FROM shop_customer
  WHERE nullif(lower(trim(email)), '') IS NOT NULL
), ids AS (
  SELECT customer_id,
         substr(m, 7, 2) || substr(m, 5, 2) || substr(m, 3, 2) || substr(m, 1, 2) || '-' ||
         substr(m, 11, 2) || substr(m, 9, 2) || '-' || substr(m, 15, 2) || substr(m, 13, 2) || '-' ||
         substr(m, 17, 4) || '-' || substr(m, 21, 12) AS contact_id
  FROM contacts
)
SELECT o.id AS order_id, o.customer_id, i.contact_id, i.contact_id IS NOT NULL AS resolved
FROM shop_order o LEFT JOIN ids i ON i.customer_id = o.customer_id
