-- Each distinct order-header row once.
SELECT DISTINCT * FROM po_order
