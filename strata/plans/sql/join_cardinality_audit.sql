-- Declared relations between source tables tested on the current rows.
WITH r_po_item_detail AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM po_item_detail) WHERE rn = 1),
r_po_order AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM po_order) WHERE rn = 1),
r_po_order_info AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM po_order_info) WHERE rn = 1),
r_po_order_item AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM po_order_item) WHERE rn = 1),
r_ship_header AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM ship_header) WHERE rn = 1),
r_ship_item AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM ship_item) WHERE rn = 1)
SELECT 'po_order.id = po_order_info.order_id' AS relation, '1:1' AS declared,
       (SELECT count(*) FROM r_po_order) AS left_rows, (SELECT count(*) FROM r_po_order_info) AS right_rows,
       (SELECT count(*) FROM r_po_order_info WHERE order_id IS NULL) AS right_null_keys,
       left_dup_keys, right_dup_keys, left_orphan_keys, right_orphan_keys, join_rows, left_dup_keys = 0 AND right_dup_keys = 0 AS holds
FROM (
    SELECT count(*) FILTER (WHERE ln > 1) AS left_dup_keys, count(*) FILTER (WHERE rn > 1) AS right_dup_keys,
           count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_orphan_keys,
           count(*) FILTER (WHERE rn IS NOT NULL AND ln IS NULL) AS right_orphan_keys,
           CAST(COALESCE(sum(ln * rn), 0) AS BIGINT) AS join_rows
    FROM (SELECT id AS k, count(*) AS ln FROM r_po_order WHERE id IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN (SELECT order_id AS k, count(*) AS rn FROM r_po_order_info WHERE order_id IS NOT NULL GROUP BY 1) b USING (k)
)
UNION ALL
SELECT 'po_order.id = po_order_item.order_id' AS relation, '1:n' AS declared,
       (SELECT count(*) FROM r_po_order) AS left_rows, (SELECT count(*) FROM r_po_order_item) AS right_rows,
       (SELECT count(*) FROM r_po_order_item WHERE order_id IS NULL) AS right_null_keys,
       left_dup_keys, right_dup_keys, left_orphan_keys, right_orphan_keys, join_rows, left_dup_keys = 0 AS holds
FROM (
    SELECT count(*) FILTER (WHERE ln > 1) AS left_dup_keys, count(*) FILTER (WHERE rn > 1) AS right_dup_keys,
           count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_orphan_keys,
           count(*) FILTER (WHERE rn IS NOT NULL AND ln IS NULL) AS right_orphan_keys,
           CAST(COALESCE(sum(ln * rn), 0) AS BIGINT) AS join_rows
    FROM (SELECT id AS k, count(*) AS ln FROM r_po_order WHERE id IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN (SELECT order_id AS k, count(*) AS rn FROM r_po_order_item WHERE order_id IS NOT NULL GROUP BY 1) b USING (k)
)
UNION ALL
SELECT 'po_order_item.id = po_item_detail.order_item_id' AS relation, '1:1' AS declared,
       (SELECT count(*) FROM r_po_order_item) AS left_rows, (SELECT count(*) FROM r_po_item_detail) AS right_rows,
       (SELECT count(*) FROM r_po_item_detail WHERE order_item_id IS NULL) AS right_null_keys,
       left_dup_keys, right_dup_keys, left_orphan_keys, right_orphan_keys, join_rows, left_dup_keys = 0 AND right_dup_keys = 0 AS holds
FROM (
    SELECT count(*) FILTER (WHERE ln > 1) AS left_dup_keys, count(*) FILTER (WHERE rn > 1) AS right_dup_keys,
           count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_orphan_keys,
           count(*) FILTER (WHERE rn IS NOT NULL AND ln IS NULL) AS right_orphan_keys,
           CAST(COALESCE(sum(ln * rn), 0) AS BIGINT) AS join_rows
    FROM (SELECT id AS k, count(*) AS ln FROM r_po_order_item WHERE id IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN (SELECT order_item_id AS k, count(*) AS rn FROM r_po_item_detail WHERE order_item_id IS NOT NULL GROUP BY 1) b USING (k)
)
UNION ALL
SELECT 'po_order_item.id = ship_item.order_item_id' AS relation, '1:n' AS declared,
       (SELECT count(*) FROM r_po_order_item) AS left_rows, (SELECT count(*) FROM r_ship_item) AS right_rows,
       (SELECT count(*) FROM r_ship_item WHERE order_item_id IS NULL) AS right_null_keys,
       left_dup_keys, right_dup_keys, left_orphan_keys, right_orphan_keys, join_rows, left_dup_keys = 0 AS holds
FROM (
    SELECT count(*) FILTER (WHERE ln > 1) AS left_dup_keys, count(*) FILTER (WHERE rn > 1) AS right_dup_keys,
           count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_orphan_keys,
           count(*) FILTER (WHERE rn IS NOT NULL AND ln IS NULL) AS right_orphan_keys,
           CAST(COALESCE(sum(ln * rn), 0) AS BIGINT) AS join_rows
    FROM (SELECT id AS k, count(*) AS ln FROM r_po_order_item WHERE id IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN (SELECT order_item_id AS k, count(*) AS rn FROM r_ship_item WHERE order_item_id IS NOT NULL GROUP BY 1) b USING (k)
)
UNION ALL
SELECT 'ship_header.id = ship_item.shipments_id' AS relation, '1:n' AS declared,
       (SELECT count(*) FROM r_ship_header) AS left_rows, (SELECT count(*) FROM r_ship_item) AS right_rows,
       (SELECT count(*) FROM r_ship_item WHERE shipments_id IS NULL) AS right_null_keys,
       left_dup_keys, right_dup_keys, left_orphan_keys, right_orphan_keys, join_rows, left_dup_keys = 0 AS holds
FROM (
    SELECT count(*) FILTER (WHERE ln > 1) AS left_dup_keys, count(*) FILTER (WHERE rn > 1) AS right_dup_keys,
           count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NULL) AS left_orphan_keys,
           count(*) FILTER (WHERE rn IS NOT NULL AND ln IS NULL) AS right_orphan_keys,
           CAST(COALESCE(sum(ln * rn), 0) AS BIGINT) AS join_rows
    FROM (SELECT id AS k, count(*) AS ln FROM r_ship_header WHERE id IS NOT NULL GROUP BY 1) a
    FULL OUTER JOIN (SELECT shipments_id AS k, count(*) AS rn FROM r_ship_item WHERE shipments_id IS NOT NULL GROUP BY 1) b USING (k)
)
