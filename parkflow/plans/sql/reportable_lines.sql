-- Lines eligible for June 2024's daily reports: offering products on orders with
-- status 20 or 30 and a ticketing number, whose description names the period.
WITH offerings AS (
  SELECT id, name FROM product
  WHERE type = 10 AND NOT contains(name, 'Admission') AND NOT contains(name, 'ParkHopper')
), members AS (
  SELECT p.id AS product_id, o.name AS offering FROM product p JOIN offerings o ON p.parent_id = o.id
), ords AS (
  SELECT id FROM shop_order WHERE status IN (20, 30) AND nullif(trim(ticketing_number), '') IS NOT NULL
), l AS (
  SELECT DISTINCT ON (id) id, order_id, product_id, attribute_description FROM order_line
)
SELECT l.id AS line_id, l.order_id, l.product_id, m.offering
FROM l JOIN members m ON m.product_id = l.product_id
WHERE l.order_id IN (SELECT id FROM ords)
  AND contains(l.attribute_description, '2024') AND contains(l.attribute_description, 'June')
