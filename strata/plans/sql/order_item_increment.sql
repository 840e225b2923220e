-- Order-line changes made on {bizdate}, latest per line.
WITH s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order_item
        WHERE modify_time >= DATE '{bizdate}' AND modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1
)
SELECT DATE '{bizdate}' AS _pt, CAST(purchaser_id AS VARCHAR) AS pur_id, id AS order_item_id, order_id,
       upper(trim(status)) AS status, count, tax_included_price, tax_included_amount, is_deleted, modify_time
FROM s
