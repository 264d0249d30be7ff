-- Multiset diff of product-discount links.
WITH w AS (SELECT product_id, other_id AS discount_id, count(*) AS n FROM product_link
           WHERE link_kind = 'discount' AND source = 'shop' GROUP BY ALL),
c AS (SELECT product_id, other_id AS discount_id, count(*) AS n FROM product_link
      WHERE link_kind = 'discount' AND source = 'crm' GROUP BY ALL)
SELECT coalesce(w.product_id, c.product_id) AS product_id,
       coalesce(w.discount_id, c.discount_id) AS discount_id,
       coalesce(w.n, 0) AS wanted_count, coalesce(c.n, 0) AS current_count,
       greatest(coalesce(w.n, 0) - coalesce(c.n, 0), 0) AS to_add,
       greatest(coalesce(c.n, 0) - coalesce(w.n, 0), 0) AS to_remove
FROM w FULL OUTER JOIN c ON w.product_id = c.product_id AND w.discount_id = c.discount_id
