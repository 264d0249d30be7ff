-- Customers with an email and an account number whose name, gender or birth-date
-- attribute has a pending change, with the changed keys.
WITH pending AS (
  SELECT DISTINCT entity_id FROM change_log
  WHERE lower(entity_name) = 'genericattribute' AND date_sync IS NULL
    AND record_state IN ('Added', 'Updated') AND updated_by_id IS NOT NULL AND updated_by_id <> 0
), changed AS (
  SELECT a.entity_id AS customer_id, a.key FROM customer_attribute a
  WHERE a.id IN (SELECT entity_id FROM pending) AND a.key_group = 'Customer'
    AND a.key IN ('FirstName', 'LastName', 'Gender', 'DateOfBirth')
)
SELECT customer_id, array_to_string(list_sort(list(DISTINCT key)), ',') AS changed_keys
FROM changed
WHERE customer_id IN (SELECT id FROM shop_customer
                      WHERE nullif(trim(email), '') IS NOT NULL AND nullif(trim(account_number), '') IS NOT NULL)
GROUP BY customer_id
