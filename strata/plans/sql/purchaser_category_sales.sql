-- Sales per tenant and category on {bizdate}, totals above {threshold}.
WITH wide AS ({po_item_wide})
SELECT _pt, pur_id, category_name,
       CAST(sum(item_total_amount) AS DECIMAL(28,2)) AS total_sales_amount,
       count(DISTINCT order_id) AS total_orders,
       max(order_time) AS latest_order_time
FROM wide
GROUP BY _pt, pur_id, category_name
HAVING sum(item_total_amount) > {threshold}
