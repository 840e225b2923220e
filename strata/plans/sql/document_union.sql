-- Live order and shipment headers at the end of {bizdate}, stacked.
WITH o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), h AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM ship_header WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
)
SELECT 'po_order' AS source, id AS doc_id, CAST(purchaser_id AS VARCHAR) AS pur_id, supplier_id, code,
       upper(trim(status)) AS status, CAST(amount AS DECIMAL(30,10)) AS amount, upper(trim(currency)) AS currency,
       create_time
FROM o
UNION ALL
SELECT 'ship_header', id, CAST(purchaser_id AS VARCHAR), supplier_id, code, upper(trim(status)),
       CAST(amount AS DECIMAL(30,10)), upper(trim(currency)), create_time
FROM h
