-- Rows and share per tenant of the order-line extract.
SELECT purchaser_id, count(*) AS rows,
       count(*) / (SELECT count(*) FROM po_order_item)::DOUBLE AS share,
       count(*) / (SELECT count(*) FROM po_order_item)::DOUBLE >= {threshold} AS hot
FROM po_order_item GROUP BY purchaser_id
