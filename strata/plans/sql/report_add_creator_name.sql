-- Detail report rows with the order creator's name on {bizdate}.
WITH r AS ({sales_detail_report}),
o AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn
        FROM po_order WHERE modify_time < DATE '{bizdate}' + INTERVAL 1 DAY
    ) WHERE rn = 1
)
SELECT r.*, u.name AS creator_name
FROM r JOIN o ON r.order_id = o.id LEFT JOIN sys_user u ON u.id = o.creator
