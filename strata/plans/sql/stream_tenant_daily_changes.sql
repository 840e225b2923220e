-- Distinct order-line changes per tenant and change date.
WITH c AS (SELECT DISTINCT id, modify_time, purchaser_id, is_deleted FROM po_order_item)
SELECT purchaser_id, CAST(modify_time AS DATE) AS change_date, count(*) AS changes, count(DISTINCT id) AS lines,
       count(*) FILTER (WHERE is_deleted = 1) AS deletions
FROM c GROUP BY purchaser_id, CAST(modify_time AS DATE)
