-- Status transitions across each order's change history.
WITH h AS (
    SELECT DISTINCT id, modify_time, upper(trim(status)) AS status FROM po_order
), p AS (
    SELECT id, lag(status) OVER (PARTITION BY id ORDER BY modify_time) AS from_status, status AS to_status,
           row_number() OVER (PARTITION BY id ORDER BY modify_time) AS n
    FROM h
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS orders
FROM p WHERE n > 1 GROUP BY from_status, to_status
