-- Tenant and order-month metrics on {bizdate}.
WITH wide AS ({po_item_wide})
SELECT _pt, pur_id, CAST(date_trunc('month', order_time) AS DATE) AS order_month,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(item_total_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(item_total_amount) AS DOUBLE) / NULLIF(CAST(sum(quantity) AS DOUBLE), 0) AS avg_unit_price
FROM wide
GROUP BY _pt, pur_id, CAST(date_trunc('month', order_time) AS DATE)
