-- Shipment-line wide table at the end of {bizdate}.
WITH line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM ship_item WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), hdr AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM ship_header WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1 AND is_deleted = 0
), rate AS (
    SELECT l.*, regexp_replace(trim(l.tax_rate), '\s+', '', 'g') AS rt FROM line l
), parsed AS (
    SELECT *, rt LIKE '%\%' ESCAPE '\' AS pct,
           TRY_CAST(CASE WHEN rt LIKE '%\%' ESCAPE '\' THEN left(rt, length(rt) - 1) ELSE rt END AS DECIMAL(30,10)) AS x
    FROM rate
)
SELECT
    DATE '{bizdate}' AS _pt,
    CAST(COALESCE(l.purchaser_id, h.purchaser_id) AS VARCHAR) AS pur_id,
    l.id AS shipment_item_id,
    l.shipments_id,
    l.order_id,
    l.order_item_id,
    l.supplier_id,
    CAST(COALESCE(l.send_count, 0) AS DECIMAL(30,10)) AS send_count,
    CAST(CASE WHEN l.rt = '免税' THEN 0
              WHEN l.pct OR l.x > 1 THEN l.x / 100
              ELSE l.x END AS DECIMAL(30,10)) AS tax_rate,
    upper(trim(h.status)) AS ship_status,
    CASE h.receive_status WHEN 0 THEN '待收货' WHEN 1 THEN '已收货' WHEN 2 THEN '已拒收' ELSE '未知' END
        AS receive_status_desc,
    h.send_time,
    h.estimated_arrive_time,
    h.arrive_time
FROM parsed l
JOIN hdr h ON l.shipments_id = h.id
