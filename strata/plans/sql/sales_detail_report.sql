-- Detail report rows of the chosen categories on {bizdate}.
WITH wide AS ({po_item_wide})
SELECT _pt, pur_id, order_item_id, order_id, product_name, category_name, order_status_desc,
       quantity, price, item_total_amount, order_time
FROM wide
WHERE lower(trim(category_name)) IN ({categories})
