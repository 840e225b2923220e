-- Rows and distinct ids of extract day {bizdate} per source table.
SELECT 'po_order' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM po_order WHERE pt = DATE '{bizdate}'
UNION ALL
SELECT 'po_order_info' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM po_order_info WHERE pt = DATE '{bizdate}'
UNION ALL
SELECT 'po_order_item' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM po_order_item WHERE pt = DATE '{bizdate}'
UNION ALL
SELECT 'po_item_detail' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM po_item_detail WHERE pt = DATE '{bizdate}'
UNION ALL
SELECT 'ship_header' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM ship_header WHERE pt = DATE '{bizdate}'
UNION ALL
SELECT 'ship_item' AS table_name, DATE '{bizdate}' AS pt, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM ship_item WHERE pt = DATE '{bizdate}'
