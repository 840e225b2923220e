-- Live order lines with order, order parties and product as they stood at the end of {bizdate}.
WITH item AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_order_item WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1 AND is_deleted = 0
), po_order_live AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1 AND is_deleted = 0
), info_live AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_order_info WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1 AND is_deleted = 0
), info AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modify_time DESC, id DESC) AS pick FROM info_live) WHERE pick = 1
), detail_live AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
                   FROM po_item_detail WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY) WHERE rn = 1 AND is_deleted = 0
), detail AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY modify_time DESC, id DESC) AS pick FROM detail_live) WHERE pick = 1
)
SELECT DATE '{bizdate}' AS _pt, CAST(i.purchaser_id AS VARCHAR) AS pur_id, i.id, i.order_id, i.purchaser_id, i.supplier_id, i.product_id,
    i.item_code, i.serial_code, i.status, i.count, i.cancel_count, i.tax_included_price, i.tax_excluded_price, i.tax_included_amount,
    i.tax_point, i.currency, i.send_status, i.receive_status, i.creator, i.modifier,
    date_trunc('second', i.create_time) AS create_time, date_trunc('second', i.modify_time) AS modify_time, i.remark,
    o.id AS po_order_id, o.code AS po_order_code, o.status AS po_order_status, o.audit_status AS po_order_audit_status,
    o.invoice_type AS po_order_invoice_type, o.amount AS po_order_amount, o.freight_price AS po_order_freight_price,
    date_trunc('second', o.create_time) AS po_order_create_time, date_trunc('second', o.modify_time) AS po_order_modify_time,
    f.id AS info_id, f.supplier_code AS info_supplier_code, f.supplier_name AS info_supplier_name,
    f.business_unit_name AS info_business_unit_name, f.settle_company_name AS info_settle_company_name, f.receiver_name AS info_receiver_name,
    d.id AS detail_id, d.name AS detail_name, d.code AS detail_code, d.materiel_category_code AS detail_materiel_category_code,
    d.materiel_category_name AS detail_materiel_category_name, d.unit_name AS detail_unit_name, d.brand AS detail_brand
FROM item i LEFT JOIN po_order_live o ON i.order_id = o.id LEFT JOIN info f ON f.order_id = o.id LEFT JOIN detail d ON d.order_item_id = i.id
