-- Base price item of each product (type 5), keyed by the stable GUID of
-- 'Base' + id (MD5 laid out as a .NET GUID); a missing price is 0.
WITH p AS (SELECT id, price, md5('Base' || CAST(id AS VARCHAR)) AS m FROM product WHERE type = 5)
SELECT substr(m, 7, 2) || substr(m, 5, 2) || substr(m, 3, 2) || substr(m, 1, 2) || '-' ||
       substr(m, 11, 2) || substr(m, 9, 2) || '-' || substr(m, 15, 2) || substr(m, 13, 2) || '-' ||
       substr(m, 17, 4) || '-' || substr(m, 21, 12) AS item_id,
       id AS product_id, 'base' AS price_list, CAST(coalesce(price, 0) AS DECIMAL(18, 4)) AS price
FROM p
