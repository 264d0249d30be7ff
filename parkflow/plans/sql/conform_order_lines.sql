-- Order lines with pre-discount unit prices and totals restored, or rejected.
WITH l AS (SELECT DISTINCT * FROM order_line),
f AS (
  SELECT *, ((discount_incl_tax > 0 OR discount_excl_tax > 0)
             AND (quantity IS NULL OR quantity = 0)) AS no_qty FROM l
)
SELECT id AS line_id, order_id,
  CASE WHEN no_qty THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN no_qty THEN 'no quantity' END AS reason,
  CASE WHEN NOT no_qty THEN CASE WHEN unit_price_incl_tax > 0 AND discount_incl_tax > 0
       THEN round(unit_price_incl_tax + discount_incl_tax / quantity, 4) ELSE unit_price_incl_tax END END AS unit_incl_tax,
  CASE WHEN NOT no_qty THEN CASE WHEN unit_price_excl_tax > 0 AND discount_excl_tax > 0
       THEN round(unit_price_excl_tax + discount_excl_tax / quantity, 4) ELSE unit_price_excl_tax END END AS unit_excl_tax,
  CASE WHEN NOT no_qty THEN CASE WHEN unit_price_incl_tax > 0 AND discount_incl_tax > 0
       THEN price_incl_tax + discount_incl_tax ELSE price_incl_tax END END AS total_incl_tax,
  CASE WHEN NOT no_qty THEN CASE WHEN unit_price_excl_tax > 0 AND discount_excl_tax > 0
       THEN price_excl_tax + discount_excl_tax ELSE price_excl_tax END END AS total_excl_tax
FROM f
