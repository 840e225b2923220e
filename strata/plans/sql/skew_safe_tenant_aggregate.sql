-- Per-tenant aggregate of the current live order lines.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY modify_time DESC) AS rn FROM po_order_item
    ) WHERE rn = 1 AND is_deleted = 0
)
SELECT purchaser_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(tax_included_amount) AS DECIMAL(28,4)) AS amount, max(modify_time) AS last_change
FROM cur GROUP BY purchaser_id
