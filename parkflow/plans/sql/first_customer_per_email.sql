-- Least customer id per normalized email and how many ids share it.
SELECT e AS email, min(id) AS customer_id, count(*) AS customers
FROM (SELECT id, nullif(lower(trim(email)), '') AS e FROM shop_customer)
WHERE e IS NOT NULL GROUP BY e
