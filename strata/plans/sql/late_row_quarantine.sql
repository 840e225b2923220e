-- Every order-line row with its extract lag and destination.
SELECT id, modify_time, pt, CAST(datediff('day', CAST(modify_time AS DATE), pt) AS INTEGER) AS lag_days,
       CASE WHEN datediff('day', CAST(modify_time AS DATE), pt) > {allowed_lag} THEN 'quarantine' ELSE 'ods' END AS target
FROM po_order_item
