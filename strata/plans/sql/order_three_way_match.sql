-- What was ordered, received and invoiced per order.
WITH line AS ({po_item_wide}), receipt AS ({receipts}), invoice AS (SELECT * FROM ({settlement_wide}) WHERE invoice_status <> 'VOID'),
received AS (SELECT pur_id, order_item_id, sum(received_count) AS n FROM receipt GROUP BY ALL),
ordered AS (
    SELECT l._pt, l.pur_id, l.order_id, sum(l.item_total_amount) AS ordered_amount,
           sum(round(CAST(coalesce(l.price, 0) AS DECIMAL(18,4)) * CAST(coalesce(r.n, 0) AS DECIMAL(19,4)), 2)) AS received_amount
    FROM line l LEFT JOIN received r ON l.pur_id = r.pur_id AND l.order_item_id = r.order_item_id GROUP BY ALL
), invoiced AS (SELECT pur_id, order_id, sum(invoice_amount) AS amount FROM invoice GROUP BY ALL)
SELECT o.*, coalesce(amount, 0) AS invoiced_amount,
       coalesce(amount, 0) <= ordered_amount AND coalesce(amount, 0) <= received_amount AS payable
FROM ordered o LEFT JOIN invoiced i ON o.pur_id = i.pur_id AND o.order_id = i.order_id
