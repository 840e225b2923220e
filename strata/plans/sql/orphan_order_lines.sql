-- Order lines whose order never arrived in any extract.
WITH l AS (
    SELECT id, arg_max(order_id, modify_time) AS order_id, arg_max(purchaser_id, modify_time) AS purchaser_id,
           min(pt) AS first_pt, count(*) AS rows
    FROM po_order_item GROUP BY id
)
SELECT id AS order_item_id, order_id, CAST(purchaser_id AS VARCHAR) AS pur_id, first_pt, rows
FROM l WHERE order_id NOT IN (SELECT id FROM po_order)
