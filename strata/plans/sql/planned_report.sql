-- Every field of the live order lines and their live orders at the end of {bizdate}.
WITH wide AS ({po_item_wide}), item AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_order_item WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1
), head AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1
), label AS (
    SELECT * FROM (VALUES ('DRAFT', '草稿'), ('NEW', '新建'), ('CONFIRMED', '已确认'), ('PROCESSED', '已处理'),
                          ('DONE', '已完成'), ('CANCEL', '已取消'), ('REJECTED', '已拒绝')) t(code, label)
)
SELECT w._pt, w.pur_id, i.id, i.order_id, i.purchaser_id, i.supplier_id, i.product_id, i.item_code, i.serial_code, i.status, i.count,
    i.cancel_count, i.tax_included_price, i.tax_excluded_price, i.tax_included_amount, i.tax_point, i.currency, i.send_status,
    i.receive_status, i.creator, i.modifier, date_trunc('second', i.create_time) AS create_time,
    date_trunc('second', i.modify_time) AS modify_time, i.remark,
    h.id AS po_order_id, h.code AS po_order_code, h.purchaser_id AS po_order_purchaser_id, h.supplier_id AS po_order_supplier_id,
    h.purchaser_company_id AS po_order_purchaser_company_id, h.status AS po_order_status, h.send_status AS po_order_send_status,
    h.receive_status AS po_order_receive_status, h.audit_status AS po_order_audit_status, h.invoice_type AS po_order_invoice_type,
    h.currency AS po_order_currency, h.amount AS po_order_amount, h.freight_price AS po_order_freight_price, h.remark AS po_order_remark,
    h.extend_content AS po_order_extend_content, h.creator AS po_order_creator, h.modifier AS po_order_modifier,
    date_trunc('second', h.create_time) AS po_order_create_time, date_trunc('second', h.modify_time) AS po_order_modify_time,
    h.version AS po_order_version,
    coalesce((SELECT label FROM label WHERE code = upper(trim(i.status))), '未知') AS status_desc,
    coalesce((SELECT label FROM label WHERE code = upper(trim(h.status))), '未知') AS po_order_status_desc
FROM wide w JOIN item i ON w.order_item_id = i.id JOIN head h ON i.order_id = h.id
