-- Shop customers as CRM contacts.
SELECT id AS source_id, nullif(lower(trim(email)), '') AS email,
       nullif(trim(account_number), '') AS account_number,
       CASE WHEN coalesce(active, false) AND NOT coalesce(deleted, false) THEN 0 ELSE 1 END AS state,
       CASE WHEN coalesce(active, false) AND NOT coalesce(deleted, false) THEN 1 ELSE 2 END AS status,
       'shop' AS origin, nullif(billing_address_id, 0) AS billing_address_id,
       nullif(shipping_address_id, 0) AS shipping_address_id, store_id
FROM shop_customer WHERE id > 0
