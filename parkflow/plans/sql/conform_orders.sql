-- Shop orders as CRM order fields.
SELECT id AS source_id, 'Order# ' || id AS name,
       CASE status WHEN 10 THEN 2 WHEN 20 THEN 1 WHEN 30 THEN 690970000
                   WHEN 35 THEN 690970001 WHEN 40 THEN 690970002 END AS crm_status,
       CASE WHEN coalesce(price_group_id, 0) = 0 THEN 40 ELSE price_group_id END AS price_group,
       CASE WHEN tax > 0 THEN tax END AS tax,
       CASE WHEN discount > 0 THEN discount END AS discount,
       CASE WHEN total > 0 THEN total END AS total,
       CASE WHEN refunded > 0 THEN refunded END AS refunded,
       'default' AS currency, created_on,
       nullif(trim(ticketing_number), '') AS ticketing_number
FROM shop_order WHERE id > 0
