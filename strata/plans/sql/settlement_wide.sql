-- Invoices that live at the end of {bizdate}, with the live payments made on them.
WITH invoice AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM fin_invoice WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), payment AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM fin_payment WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0 AND upper(trim(status)) = 'PAID'
)
SELECT
    DATE '{bizdate}' AS _pt, CAST(i.purchaser_id AS VARCHAR) AS pur_id, i.id AS invoice_id, i.order_id, i.contract_id, i.supplier_id,
    coalesce(i.code, '') AS invoice_code, coalesce(upper(trim(i.status)), '') AS invoice_status,
    CASE i.invoice_type WHEN 0 THEN '普通发票' WHEN 1 THEN '增值发票' ELSE '未知' END AS invoice_type_desc,
    CAST(coalesce(i.amount, 0) AS DECIMAL(30,10)) AS invoice_amount, CAST(coalesce(i.tax_amount, 0) AS DECIMAL(30,10)) AS tax_amount,
    i.invoice_time,
    (SELECT count(*) FROM payment p WHERE p.invoice_id = i.id) AS payment_count,
    CAST(coalesce((SELECT sum(p.amount) FROM payment p WHERE p.invoice_id = i.id), 0) AS DECIMAL(30,10)) AS paid_amount,
    (SELECT max(p.pay_time) FROM payment p WHERE p.invoice_id = i.id) AS last_pay_time,
    i.create_time, i.modify_time
FROM invoice i
