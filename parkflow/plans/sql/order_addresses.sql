-- Orders of customers with a non-blank email, with billing and shipping address
-- fields joined on their own address ids; state 0 as null.
SELECT o.id AS order_id, o.customer_id, nullif(lower(trim(c.email)), '') AS email,
       b.line1 AS billing_line1, b.city AS billing_city, b.zip AS billing_zip,
       b.country_id AS billing_country_id, nullif(b.state_id, 0) AS billing_state_id,
       s.line1 AS shipping_line1, s.city AS shipping_city,
       s.country_id AS shipping_country_id, nullif(s.state_id, 0) AS shipping_state_id
FROM shop_order o
JOIN shop_customer c ON c.id = o.customer_id AND nullif(lower(trim(c.email)), '') IS NOT NULL
LEFT JOIN postal_address b ON b.id = o.billing_address_id
LEFT JOIN postal_address s ON s.id = o.shipping_address_id
WHERE o.customer_id > 0
