-- Customer profile attributes pivoted to one row per customer.
SELECT entity_id AS customer_id,
  max(CASE WHEN key = 'FirstName' THEN value END) AS first_name,
  max(CASE WHEN key = 'LastName' THEN value END) AS last_name,
  max(CASE WHEN key = 'Gender' THEN value END) AS gender,
  max(CASE WHEN key = 'DateOfBirth' THEN value END) AS date_of_birth
FROM customer_attribute
WHERE key_group = 'Customer' AND key IN ('FirstName', 'LastName', 'Gender', 'DateOfBirth')
GROUP BY entity_id
