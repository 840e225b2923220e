-- Key-value rows of the tenant and category sales summary on {bizdate}.
WITH s AS ({purchaser_category_sales})
SELECT _pt, pur_id, category_name, 'total_sales_amount' AS metric, CAST(total_sales_amount AS VARCHAR) AS value FROM s
UNION ALL
SELECT _pt, pur_id, category_name, 'total_orders', CAST(total_orders AS VARCHAR) FROM s
UNION ALL
SELECT _pt, pur_id, category_name, 'latest_order_time', strftime(latest_order_time, '%Y-%m-%d %H:%M:%S') FROM s
