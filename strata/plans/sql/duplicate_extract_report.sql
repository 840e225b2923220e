-- Rows delivered more than once per source table and extract date.
SELECT 'po_order' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM po_order t GROUP BY ALL) GROUP BY pt
UNION ALL
SELECT 'po_order_info' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM po_order_info t GROUP BY ALL) GROUP BY pt
UNION ALL
SELECT 'po_order_item' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM po_order_item t GROUP BY ALL) GROUP BY pt
UNION ALL
SELECT 'po_item_detail' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM po_item_detail t GROUP BY ALL) GROUP BY pt
UNION ALL
SELECT 'ship_header' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM ship_header t GROUP BY ALL) GROUP BY pt
UNION ALL
SELECT 'ship_item' AS table_name, pt, sum(c) AS rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows
FROM (SELECT t.*, count(*) AS c FROM ship_item t GROUP BY ALL) GROUP BY pt
