-- When each order reached each stage by the end of {bizdate}.
WITH line AS ({po_item_wide}), ship AS ({ship_item_wide}), receipt AS ({receipts}),
invoice AS (SELECT * FROM ({settlement_wide}) WHERE invoice_status <> 'VOID'),
seen AS (
    SELECT pur_id, order_id, 2 AS stage, send_time AS moment FROM ship UNION ALL
    SELECT pur_id, order_id, 3, receive_time FROM receipt UNION ALL
    SELECT pur_id, order_id, 4, invoice_time FROM invoice UNION ALL
    SELECT pur_id, order_id, 5, last_pay_time FROM invoice
), times AS (
    SELECT pur_id, order_id, min(moment) FILTER (stage = 2) AS shipped, max(moment) FILTER (stage = 3) AS received,
           max(moment) FILTER (stage = 4) AS invoiced, max(moment) FILTER (stage = 5) AS paid
    FROM seen WHERE moment < DATE '{bizdate}' + INTERVAL 1 DAY GROUP BY ALL
), orders AS (
    SELECT _pt, pur_id, order_id, min(order_time) FILTER (order_time < DATE '{bizdate}' + INTERVAL 1 DAY) AS ordered FROM line GROUP BY ALL
)
SELECT o._pt, o.pur_id, o.order_id, ordered AS ordered_time, shipped AS shipped_time, received AS received_time,
       invoiced AS invoiced_time, paid AS paid_time,
       CASE WHEN paid IS NOT NULL THEN 'paid' WHEN invoiced IS NOT NULL THEN 'invoiced' WHEN received IS NOT NULL THEN 'received'
            WHEN shipped IS NOT NULL THEN 'shipped' ELSE 'ordered' END AS stage,
       CAST(date_diff('day', CAST(coalesce(paid, invoiced, received, shipped, ordered) AS DATE), DATE '{bizdate}') AS INTEGER) AS stage_days
FROM orders o LEFT JOIN times t ON o.pur_id = t.pur_id AND o.order_id = t.order_id
