-- Ordered against shipped quantity per live order line on {bizdate}.
WITH wide AS ({po_item_wide}),
ship AS ({ship_item_wide}),
shipped AS (
    SELECT pur_id, order_item_id, sum(send_count) AS shipped, count(*) AS lines FROM ship GROUP BY pur_id, order_item_id
)
SELECT w._pt, w.pur_id, w.order_item_id, w.order_id,
       w.quantity AS ordered_quantity,
       CAST(COALESCE(s.shipped, 0) AS DECIMAL(30,10)) AS shipped_quantity,
       COALESCE(s.lines, 0) AS shipment_lines,
       CAST(w.quantity - COALESCE(s.shipped, 0) AS DECIMAL(30,10)) AS open_quantity
FROM wide w
LEFT JOIN shipped s ON w.pur_id = s.pur_id AND w.order_item_id = s.order_item_id
