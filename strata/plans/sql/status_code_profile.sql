-- Raw status values against the documented code lists.
SELECT 'po_order' AS table_name, status AS raw_status, count(*) AS rows, upper(trim(status)) AS normalized,
       COALESCE(upper(trim(status)) IN ('DRAFT','NEW','CONFIRMED','PROCESSED','DONE','CANCEL','REJECTED'), false) AS known,
       COALESCE(upper(trim(status)) IN ('DRAFT','NEW','CONFIRMED','PROCESSED','DONE','CANCEL','REJECTED') AND status = upper(trim(status)), false) AS clean
FROM po_order GROUP BY status
UNION ALL
SELECT 'po_order_item' AS table_name, status AS raw_status, count(*) AS rows, upper(trim(status)) AS normalized,
       COALESCE(upper(trim(status)) IN ('DRAFT','NEW','CONFIRMED','PROCESSED','DONE','CANCEL','REJECTED'), false) AS known,
       COALESCE(upper(trim(status)) IN ('DRAFT','NEW','CONFIRMED','PROCESSED','DONE','CANCEL','REJECTED') AND status = upper(trim(status)), false) AS clean
FROM po_order_item GROUP BY status
UNION ALL
SELECT 'ship_header' AS table_name, status AS raw_status, count(*) AS rows, upper(trim(status)) AS normalized,
       COALESCE(upper(trim(status)) IN ('NEW','REJECT'), false) AS known,
       COALESCE(upper(trim(status)) IN ('NEW','REJECT') AND status = upper(trim(status)), false) AS clean
FROM ship_header GROUP BY status
UNION ALL
SELECT 'ship_item' AS table_name, status AS raw_status, count(*) AS rows, upper(trim(status)) AS normalized,
       COALESCE(upper(trim(status)) IN ('NEW','REJECT'), false) AS known,
       COALESCE(upper(trim(status)) IN ('NEW','REJECT') AND status = upper(trim(status)), false) AS clean
FROM ship_item GROUP BY status
