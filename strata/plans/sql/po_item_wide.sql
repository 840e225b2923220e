-- Order-line wide table at the end of {bizdate}.
WITH line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order_item WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), ord AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), prod AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY modify_time DESC, id DESC) AS rn
        FROM po_item_detail
    ) WHERE rn = 1
)
SELECT
    DATE '{bizdate}' AS _pt,
    CAST(COALESCE(l.purchaser_id, o.purchaser_id) AS VARCHAR) AS pur_id,
    l.id AS order_item_id,
    l.order_id,
    l.supplier_id,
    l.product_id,
    p.name AS product_name,
    lower(trim(p.materiel_category_name)) AS category_name,
    upper(trim(o.status)) AS order_status,
    CASE upper(trim(o.status))
        WHEN 'DRAFT' THEN '草稿' WHEN 'NEW' THEN '新建' WHEN 'CONFIRMED' THEN '已确认'
        WHEN 'PROCESSED' THEN '已处理' WHEN 'DONE' THEN '已完成' WHEN 'CANCEL' THEN '已取消'
        WHEN 'REJECTED' THEN '已拒绝' ELSE '未知' END AS order_status_desc,
    CAST(trunc(l.count) AS BIGINT) AS quantity,
    CAST(l.tax_included_price AS DECIMAL(30,10)) AS price,
    CAST(CASE WHEN l.count IS NULL OR l.tax_included_price IS NULL THEN 0
         ELSE round(l.tax_included_price * trunc(l.count), 2) END AS DECIMAL(18,2)) AS item_total_amount,
    o.create_time AS order_time
FROM line l
JOIN ord o ON l.order_id = o.id
LEFT JOIN prod p ON p.order_item_id = l.id
