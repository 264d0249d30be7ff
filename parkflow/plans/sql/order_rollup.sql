-- Weekly-style rollup of every order's lines.
WITH l AS (
  SELECT DISTINCT ol.id AS line_id, ol.order_id, ol.quantity,
         coalesce(p.name, '') AS pname, f.name AS fname
  FROM order_line ol
  LEFT JOIN product p ON p.id = ol.product_id
  LEFT JOIN product f ON f.id = p.parent_id AND f.type = 10
), m AS (
  SELECT *, coalesce(contains(fname, 'Admission') OR contains(fname, 'ParkHopper'), false) AS adm,
         coalesce(quantity, -1) AS q FROM l
)
SELECT order_id,
  coalesce(replace(arg_min(CASE WHEN adm THEN fname END, CASE WHEN adm THEN (pname, line_id) END), 'Admission', ''), '') AS park,
  coalesce(nullif(replace(replace(replace(
      coalesce(string_agg(CASE WHEN NOT adm THEN pname || ' - ' || q || ';' END, '' ORDER BY pname, line_id), ''),
      'Adult', 'A'), 'Child', 'C'), 'Senior', 'S'), ''), 'Tickets Only') AS add_ons,
  coalesce(sum(CASE WHEN adm AND contains(pname, 'Adult') THEN q END), 0) AS adults,
  coalesce(sum(CASE WHEN adm AND contains(pname, 'Child') THEN q END), 0) AS children,
  coalesce(sum(CASE WHEN adm AND contains(pname, 'Senior') THEN q END), 0) AS seniors
FROM m GROUP BY order_id
