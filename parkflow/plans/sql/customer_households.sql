-- Every customer with the least id that it reaches over shared emails and address ids.
WITH RECURSIVE shared AS (
  SELECT id, 'email ' || lower(trim(email)) AS tie FROM shop_customer WHERE email LIKE '%@%'
  UNION SELECT id, 'address ' || billing_address_id FROM shop_customer WHERE billing_address_id <> 0
  UNION SELECT id, 'address ' || shipping_address_id FROM shop_customer WHERE shipping_address_id <> 0
), link AS (
  SELECT id, min(id) OVER (PARTITION BY tie) AS other FROM shared
), edge AS (
  SELECT id AS a, other AS b FROM link UNION SELECT other, id FROM link
), reach AS (
  SELECT id AS a, id AS b FROM shop_customer
  UNION SELECT r.a, e.b FROM reach r JOIN edge e ON e.a = r.b
), household AS (
  SELECT a AS customer_id, min(b) AS household_id FROM reach GROUP BY a
)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS members FROM household
