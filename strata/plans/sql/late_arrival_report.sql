-- Late delivery per source table and extract date.
SELECT 'po_order' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM po_order GROUP BY pt
UNION ALL
SELECT 'po_order_info' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM po_order_info GROUP BY pt
UNION ALL
SELECT 'po_order_item' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM po_order_item GROUP BY pt
UNION ALL
SELECT 'po_item_detail' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM po_item_detail GROUP BY pt
UNION ALL
SELECT 'ship_header' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM ship_header GROUP BY pt
UNION ALL
SELECT 'ship_item' AS table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', CAST(modify_time AS DATE), pt) > 1) AS late_rows,
       CAST(max(datediff('day', CAST(modify_time AS DATE), pt)) AS INTEGER) AS max_lag_days,
       min(CAST(modify_time AS DATE)) AS earliest_change_date
FROM ship_item GROUP BY pt
