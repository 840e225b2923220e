-- The whole order-line extract, every row once.
SELECT * FROM po_order_item
