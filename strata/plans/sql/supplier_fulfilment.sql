-- Fulfilment per supplier on {bizdate}.
WITH wide AS ({po_item_wide}),
f AS ({order_fulfilment})
SELECT w.supplier_id,
       count(*) AS lines,
       count(*) FILTER (WHERE f.open_quantity > 0) AS open_lines,
       count(*) FILTER (WHERE f.open_quantity <= 0) AS fully_shipped_lines,
       count(*) FILTER (WHERE f.open_quantity < 0) AS over_shipped_lines,
       CAST(sum(f.shipped_quantity) AS DECIMAL(38,10)) AS shipped_quantity
FROM f JOIN wide w ON f.order_item_id = w.order_item_id
GROUP BY w.supplier_id
